import base64
import hashlib
import io
import zipfile

import pytest

from commerce_spark.llm import web_archives as W
from commerce_spark.session import storage_root

SCHEMA = "page_id long, url string, html string, digest string, path string"


def expected(pages, least=0):
    """Read directly off the rows: (id, url, type, size, digest, refers to)."""
    rows = []
    for page_id, url, html, *_ in pages:
        payload = (html or "").encode()
        same = [p[0] for p in pages if (p[2] or "").encode() == payload]
        original = max((i for i in same if i is not None), default=None) if len(payload) >= least else page_id
        refers = None if page_id == original else original
        rows.append((page_id, url, "revisit" if refers is not None else "response", len(payload),
                     base64.b32encode(hashlib.sha1(payload).digest()).decode(), refers))
    return sorted(rows, key=str)


@pytest.mark.parametrize("least", [0, 10])
def test_pages_come_back_from_the_packages(spark, tmp_path, prose, least):
    # Made-up pages: copies, missing values, a repeated row, a very long text and ids at the ends of their range.
    pages = [(n, f"http://a.example/{n}", f"<p>{prose(n % 7, 20)} ü</p>", "x", None) for n in range(-3, 40)]
    pages += [(100, None, None, None, "y"), (101, "http://b.example/", "", None, None), (101, "http://b.example/", "", None, None),
              (None, "http://c.example/", "same", None, None), (None, "http://c.example/2", "same", None, None), (7, "u", "short", None, None),
              (2**63 - 1, "u", "short", None, None), (-2**63, "u", prose(1, 200_000), None, None)]
    packages = W.write_packages(spark.createDataFrame(pages, SCHEMA).repartition(3), str(tmp_path / "out"), least, package_bytes=4000)
    assert packages.count() > 3
    found = W.read_packages(packages).collect()
    assert all(r.intact for r in found)
    assert sorted([tuple(r)[:6] for r in found], key=str) == expected(pages, least)
    texts = {r.payload_digest: r.payload for r in found if r.record_type == "response"}
    assert {bytes(texts[r.payload_digest]).decode() for r in found} == {p[2] or "" for p in pages}


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert W.read_packages(W.write_packages(empty, f"{storage_root(spark)}/no-pages")).count() == 0


def test_control_characters_stay_within_a_header(spark, tmp_path):
    packages = W.write_packages(spark.createDataFrame([(1, "a\r\nWARC-Type: b", "x", "", "")], SCHEMA), str(tmp_path))
    assert W.read_packages(packages).first().url == "a%0D%0AWARC-Type: b"


def package(members, method=zipfile.ZIP_STORED, comment=b""):
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", method) as made:
        for name, data in members.items():
            made.writestr(name, data)
        made.comment = comment
    return file


def member(file, name):
    header, length = W.stored_members(file, file.seek(0, 2))[name]
    file.seek(W._data_start(file, header))
    return file.read(length)


def test_directory_with_comment_and_more_members_than_16_bits_count():
    file = package({f"{n}": f"data {n}" for n in range(70_000)}, comment=b"PK\x05\x06 in a comment")
    assert len(W.stored_members(file, file.seek(0, 2))) == 70_000
    assert member(file, "69999") == b"data 69999"


def test_member_beyond_4_gb(tmp_path):
    path = tmp_path / "large.zip"
    with path.open("wb") as file:
        file.truncate(5 << 30)  # a hole: it takes no space
    with zipfile.ZipFile(path, "a") as made:
        made.writestr("far", "away")
    with path.open("rb") as file:
        assert member(file, "far") == b"away"


def test_deflated_members_are_no_byte_ranges():
    file = package({"a": "b" * 100}, zipfile.ZIP_DEFLATED)
    assert W.stored_members(file, file.seek(0, 2)) == {}
    with pytest.raises(ValueError):
        W.stored_members(io.BytesIO(b"no package"), 10)


def test_packages_without_an_index_are_read_whole(spark, tmp_path):
    records = [W._record(n, f"u{n}", b"x" * n, base64.b32encode(hashlib.sha1(b"x" * n).digest()).decode(), None, "") for n in range(5)]
    (tmp_path / "a.zip").write_bytes(package({"archive/one.warc.gz": b"".join(records[:3]), "archive/two.warc.gz": b"".join(records[3:]),
                                              "pages.txt": "other"}).getvalue())
    found = W.read_packages(spark.createDataFrame([(str(tmp_path / "a.zip"),)], "path string"))
    assert sorted((r.page_id, r.payload_bytes, r.intact) for r in found.collect()) == [(n, n, True) for n in range(5)]
