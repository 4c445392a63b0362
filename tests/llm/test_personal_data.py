import random
import re

from commerce_spark.llm.personal_data import KINDS, find_personal_data, mask_personal_data, spans_by_form

PLAIN = {0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 1: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         2: r"[0-9]([\x20-]?[0-9])+", 3: r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(rank, value):
    digits = re.sub("[^0-9]", "", value)
    if rank == 1:
        return all(int(p) <= 255 for p in value.split("."))
    if rank == 2:
        doubled = [int(d) if i % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return rank == 0 or 8 <= len(digits) <= 15


def test_forms_equal_plain_patterns():
    # Addresses and numbers are made up for the test.
    parts = ["a", "b.c", "@", "mail.example", ".", "com", "_x", " ", "1", "25", "256", "4111111111111111", "-", "+", "(", ")", "é", "10.0.0.1", "+1 (555) 010-9999"]
    r = random.Random(1)
    for _ in range(20000):
        text = "".join(r.choices(parts, k=r.randint(1, 14)))
        assert spans_by_form(text) == [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if valid(k, m[0])], text


def test_labels_reveal_more(spark):
    # Made-up contacts: "mobil" mostly precedes valid phone numbers, "room" never does.
    texts = [f"Call me, mobil: +49 30 1234{i:03d} or room: 12{i:03d}." for i in range(8)] + ["mobil: 0301234999 ok", "room: 99999", None, ""]
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_chars int, spans string")
    rows = {r.doc_id: r for r in find_personal_data(frame).collect()}
    assert [tuple(s) for s in rows[8].revealed] == [(3, 7, 17)] and not rows[9].revealed and not rows[10].spans and len(rows[0].spans) == 1
    masked = {r.doc_id: r for r in mask_personal_data(frame).collect()}
    assert masked[8].text == f"mobil: [{KINDS[3]}] ok" and masked[8].n_chars == 17 and masked[10].text is None and masked[9].text == texts[9]
    assert find_personal_data(frame.limit(0)).count() == 0


def test_contexts_of_several_words(spark):
    # Made-up contacts: numbers without a country code stand where others have one.
    texts = [f"You can call me at +49 30 1234{i:03d} until noon." for i in range(5)] + [f"Please call me at 030 1234{i:03d}, thanks" for i in range(20)]
    texts += [f"We met at {1990 + i} Main Street" for i in range(9)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [r.text for r in mask_personal_data(frame).orderBy("doc_id").collect()]
    assert masked[:25] == ["You can call me at [phone] until noon."] * 5 + ["Please call me at [phone], thanks"] * 20
    assert masked[25:] == texts[25:]


def test_unknown_values_may_outnumber_known_ones(spark):
    # Made-up contacts again.
    texts = [f"tel: +49 30 555000{i}" for i in range(3)] + [f"tel: (030) 555 {i:04d}." for i in range(30)]
    masked = mask_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in masked] == ["tel: [phone]"] * 3 + ["tel: [phone]."] * 30
