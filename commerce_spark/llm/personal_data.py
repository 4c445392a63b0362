"""Find and mask personal data: by form, and by contexts learned from what the forms found.

Email addresses, IP addresses, card and phone numbers are found by their form. The one to three
words before and after such a value ("mobile: ...", "call me at ...") are contexts it vouches for. A
context is reliable if the other values in it are shaped like those it is known for; it then
reveals them, and they vouch for further contexts in the next round, until no round reveals more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: What a context needs: how well its values fit on average, and different known values. A revealed value must fit as well.
LEAST_TRUST, LEAST_SEEDS = 0.6, 3
#: Words of a context, and the characters in which they are looked for.
CONTEXT_WORDS, CONTEXT_REACH = 3, 80

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: No match can begin inside a run of digits, as one would have begun at its start.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A word with a digit, and the groups of digits that follow it.
_NUMBERED = re.compile(r"(?<![^\s,;|\"'<>:=#])[^\s,;|\"'<>:=#0-9]*+[0-9][^\s,;|\"'<>:=#]*+(?:\x20[(/-]?\x20?[0-9][0-9./()-]++(?![^\W_]))*+")
_WORD, _BREAK = re.compile(r"[^\W\d_]+"), re.compile(r"[0-9\n]")

_SPANS = "array<struct<rank:int,start:int,end:int>>"
_SPAN_TYPE = pa.list_(pa.struct([("rank", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def spans_by_form(text: str) -> list[tuple[int, int, int]]:
    """(rank in KINDS, start, end), by kind and start."""
    found, past, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > past and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append((0, start, past := domain.end()))
        at = text.find("@", max(at + 1, past))
    for m in _IP.finditer(text):
        if all(len(p) < 4 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split("."))):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((3, *m.span()))
    return found


def numbered_values(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """(start, end) of values with at least three digits that touch none of the known spans."""
    found, at, spans = [], 0, sorted((start, end) for _, start, end in known)
    past = 0
    for m in _NUMBERED.finditer(text):
        start, end = m.span()
        while end > start and not text[end - 1].isalnum():
            end -= 1
        while start < end and not (text[start].isalnum() or text[start] == "(" and ")" in text[start:end]):
            start += 1
        while at < len(spans) and spans[at][0] < end:
            past = max(past, spans[at][1])
            at += 1
        if past <= start and sum("0" <= c <= "9" for c in text[start:end]) >= 3:
            found.append((start, end))
    return found


def contexts_of(text: str, start: int, end: int) -> list[str]:
    """The one to three words before a value, and those after it, up to the next digit or line end."""
    before = _WORD.findall(_BREAK.split(text[max(0, start - CONTEXT_REACH):start])[-1].lower())[-CONTEXT_WORDS:]
    after = _WORD.findall(_BREAK.split(text[end:end + CONTEXT_REACH], maxsplit=1)[0].lower())[:CONTEXT_WORDS]
    return [" ".join(before[-n:]) + " _" for n in range(1, len(before) + 1)] + ["_ " + " ".join(after[:n]) for n in range(1, len(after) + 1)]


def _scan(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, text_key, spans by form, and values: each with its contexts, span, rank (null if unknown) and shape."""
    value_type = pa.struct([("contexts", pa.list_(pa.string())), ("value", pa.string()), ("rank", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                            ("digits", pa.int32()), ("letters", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, values = [], []
            for text in batch.column(2):
                text = text.as_py() or ""
                known = spans_by_form(text)
                spans.append([dict(rank=r, start=s, end=e) for r, s, e in known])
                values.append([])
                for rank, start, end in known + [(None, *span) for span in numbered_values(text, known)]:
                    value = text[start:end]
                    values[-1].append(dict(contexts=contexts_of(text, start, end), value=value, rank=rank, start=start, end=end,
                                           digits=len(re.findall("[0-9]", value)), letters=sum(map(str.isalpha, value)) / len(value)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(spans, _SPAN_TYPE), pa.array(values, pa.list_(value_type))],
                                             ["doc_id", "text_key", "spans", "values"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, spans {_SPANS}, values array<struct<"
             "contexts:array<string>,value:string,rank:int,start:int,end:int,digits:int,letters:double>>").checkpoint()


def _fit() -> Column:
    """From 0 to 1, how well a value's shape fits the known values of a context: number of digits and share of letters."""
    digits = F.greatest(F.col("least_digits") - F.col("digits"), F.col("digits") - F.col("most_digits"), F.lit(0))
    return F.greatest(1 - digits / 5, F.lit(0.0)) * (1 - F.abs(F.col("letters") - F.col("usual_letters")))


def reliable_contexts(scanned: DataFrame) -> DataFrame:
    """Contexts, the kind of data they announce, and the shape of its known values: context, rank,
    least_digits, most_digits, usual_letters."""
    values = scanned.select(F.explode("values").alias("x")).select(F.explode("x.contexts").alias("context"), "x.*")
    pairs = values.groupBy("context", "value").agg(F.max("rank").alias("form"), *[F.first(c).alias(c) for c in ("digits", "letters")]).checkpoint()
    known = pairs.where("form IS NOT NULL").select("value", F.col("form").alias("rank")).distinct()
    while True:
        seeds = pairs.join(known, "value").groupBy("context", "rank").agg(
            F.count("*").alias("seeds"), F.min("digits").alias("least_digits"), F.max("digits").alias("most_digits"),
            F.avg("letters").alias("usual_letters")).where(F.col("seeds") >= LEAST_SEEDS).drop("seeds")
        fit = F.when(F.col("form").isNull(), _fit()).otherwise((F.col("form") == F.col("rank")).cast("double"))
        judged = pairs.join(seeds, "context").withColumn("fit", fit).checkpoint()
        shape = ["least_digits", "most_digits", "usual_letters"]
        contexts = judged.groupBy("context", "rank").agg(F.avg("fit").alias("reliable"), *[F.first(c).alias(c) for c in shape]) \
            .where(F.col("reliable") >= LEAST_TRUST).drop("reliable").checkpoint()
        new = judged.where(F.col("form").isNull() & (F.col("fit") >= LEAST_TRUST)).join(contexts, ["context", "rank"], "left_semi") \
            .select("value", "rank").distinct().join(known, ["value", "rank"], "left_anti").checkpoint()
        if new.isEmpty():
            return contexts
        known = known.unionByName(new).checkpoint()


def _revealed(scanned: DataFrame) -> DataFrame:
    """By text_key, spans of identifiers that only a reliable context reveals."""
    unknown = scanned.select("text_key", F.explode("values").alias("x")).where("x.rank IS NULL") \
        .select("text_key", F.explode("x.contexts").alias("context"), "x.start", "x.end", "x.digits", "x.letters")
    return unknown.join(reliable_contexts(scanned), "context").withColumn("fit", _fit()).where(F.col("fit") >= LEAST_TRUST) \
        .groupBy("text_key", "start", "end").agg(F.max_by("rank", F.struct("fit", "rank")).alias("rank")) \
        .groupBy("text_key").agg(F.collect_set(F.struct("rank", "start", "end")).alias("revealed"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, spans (found by form) and revealed (by their context), both
    arrays of (rank in KINDS, start, end) with positions in characters.

    Null and empty texts have none. Repeated rows each get a row."""
    scanned = _scan(docs)
    return scanned.join(_revealed(scanned), "text_key", "left").select(
        "doc_id", F.array_sort("spans").alias("spans"), F.array_sort(F.coalesce("revealed", F.array())).alias("revealed"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind, as in [email]. n_chars, if
    present, follows the new text; null texts stay null."""
    revealed = _revealed(_scan(docs))
    rows = docs.alias("doc").join(revealed.alias("found"), F.xxhash64(F.col("doc.text")) == F.col("found.text_key"), "left") \
        .select("doc.*", "found.revealed")

    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, more in zip(batch.column(at), batch.column(batch.num_columns - 1)):
                text = text.as_py()
                if text:
                    spans = spans_by_form(text) + [(s["rank"], s["start"], s["end"]) for s in more.as_py() or ()]
                    parts, past = [], 0
                    for start, end, rank in sorted((s, e, r) for r, s, e in spans):
                        if start >= past:
                            parts += [text[past:start], f"[{KINDS[rank]}]"]
                        past = max(past, end)
                    text = "".join(parts) + text[past:]
                texts.append(text)
            columns = [*batch.columns[:-1]]
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    masked = rows.mapInArrow(run, docs.schema)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked
