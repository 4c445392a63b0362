"""Find credentials in texts with Spark SQL functions alone.

Three patterns find labelled values, access key ids and long hexadecimal runs. Beyond these, each
long token is judged by the Shannon entropy of a window that slides over it: one character enters
and one leaves at each step, so only two counts change. What counts as high depends on the
characters a token uses. Tokens on the allow-list are known to look random without being secret.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: A shorter run would be dropped whole, so the least length can stand in the pattern.
ACCESS, HEX = r"AKIA[A-Z0-9]{14,}", r"[0-9a-f]{16,}"
#: Letters and digits, or letters of both cases without any digit.
TOKEN = (r"(?<![A-Za-z0-9+/_=-])(?:(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])"
         r"|(?=(?:[a-z+/_=-]*+[A-Z]){5})(?=(?:[A-Z+/_=-]*+[a-z]){5}))[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
#: Bits per character that the densest window must reach, by the characters of the token.
HEX_BITS, MIXED_BITS, LETTER_BITS = 3.2, 3.8, 3.6
#: Without digits, a window counts if it has so many capitals and so many other characters,
#: and a token if it has so many letters outside of words, unlike names in code and paths.
LEAST_OF_CASE, LEAST_LOOSE = 5, 8
WORDS = "[A-Z]?[a-z]{3,}|[^A-Za-z]"
#: UUIDs, integrity digests, and placeholders that documentation uses.
ALLOWED = (r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$|^sha(1|256|384|512)-"
           r"|(?i:example|sample|dummy|placeholder|changeme|xxxx|0123456789|abcdefgh)")


def _matches(text: Column, pattern: str) -> Column:
    """All matches from left to right, each with start, end (in characters, exclusive) and value."""
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    begin = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["0"])
        end = start + F.length(pair["1"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["1"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def step_over_part(state: Column, part: Column) -> Column:  # appending to a short array each time keeps long texts fast
        start = F.struct(state["at"].alias("at"), begin["spans"].alias("spans"))
        return F.aggregate(part, start, step, lambda last: F.struct(last["at"].alias("at"), F.concat(state["spans"], last["spans"]).alias("spans")))

    pairs = F.arrays_zip(F.slice(between, F.lit(1), F.size(found)).alias("0"), found.alias("1"))
    return F.when(F.size(found) > 0, F.aggregate(_parts(pairs), begin, step_over_part, lambda state: state["spans"])).otherwise(begin["spans"])


def _parts(items: Column, size: int = 256) -> Column:
    """An array cut into arrays of at most ``size`` items; one empty array if there are none."""
    return F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / size).cast("int")),
                       lambda i: F.slice(items, i * size + 1, F.lit(size)))


def _apart(spans: str, others: str) -> Column:
    """The spans that overlap none of ``others``. Spans are in order, so each part of them meets only the others in its range."""
    within = lambda part: F.filter(others, lambda k: (k["start"] < F.try_element_at(part, F.lit(-1))["end"])
                                   & (F.get(part, 0)["start"] < k["end"]))
    parts = F.transform(_parts(F.col(spans)), lambda part: F.struct(part.alias("part"), within(part).alias("near")))
    return F.flatten(F.transform(parts, lambda p: F.filter(
        p["part"], lambda s: ~F.exists(p["near"], lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))))


def densest_window(value: Column, window: int = WINDOW, least_of_case: Column | int = 0) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters of an ASCII text
    that hold ``least_of_case`` capitals and as many other characters, or 0."""
    codes = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.ascii(c))
    weight = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(0.0)
    begin = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("sum"), F.lit(window * math.log2(window)).alias("least"), F.lit(0).alias("capitals"))
    capital = lambda code: F.when(code.between(65, 90), 1).otherwise(0)

    def step(state: Column, c: Column) -> Column:
        gone = F.when(c["place"] >= window, c["left"]).otherwise(-1)
        less = F.transform(state["counts"], lambda n, i: F.when(i == gone, n - 1).otherwise(n))
        old = F.get(state["counts"], gone)
        without = state["sum"] - F.when(gone >= 0, weight(old) - weight(old - 1)).otherwise(0.0)
        n = F.get(less, c["code"])
        total = without + weight(n + 1) - weight(n)
        capitals = state["capitals"] + capital(c["code"]) - capital(gone)
        return F.struct(F.transform(less, lambda m, i: F.when(i == c["code"], m + 1).otherwise(m)).alias("counts"), total.alias("sum"),
                        F.when((c["place"] >= window - 1) & capitals.between(least_of_case, window - least_of_case),
                               F.least(state["least"], total)).otherwise(state["least"]).alias("least"), capitals.alias("capitals"))

    steps = F.transform(codes, lambda c, i: F.struct(
        c.alias("code"), i.alias("place"), F.coalesce(F.get(codes, i - window), F.lit(-1)).alias("left")))
    return F.aggregate(steps, begin, step, lambda state: F.log2(F.lit(float(window))) - state["least"] / window)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and spans, an array of (start, rank, kind, end) in order,
    where rank is the place of the kind in KINDS and positions count characters.

    Null and empty texts have no spans; repeated rows each get a row. Spans of kind entropy never
    overlap others; the three patterns may overlap each other.
    """
    def spans(column: str, rank: int) -> Column:
        return F.transform(column, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"),
                                                      F.lit(KINDS[rank]).alias("kind"), s["end"].alias("end")))

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select("doc_id", _matches(text, ASSIGN).alias("assign"), _matches(text, ACCESS).alias("access"),
                        _matches(text, HEX).alias("hex"), _matches(text, TOKEN).alias("entropy"))
    labelled = F.filter("assign", lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 12)
    found = found.withColumn("assign", labelled) \
        .withColumn("known", F.concat(*[spans(k, i) for i, k in enumerate(KINDS[:3])]))
    unlisted = lambda s: ~s["value"].rlike(ALLOWED)
    letters = lambda s: ~s["value"].rlike("[0-9]")
    loose = lambda s: ~letters(s) | (F.length(F.regexp_replace(s["value"], WORDS, "")) >= LEAST_LOOSE)
    dense = lambda s: densest_window(s["value"], least_of_case=F.when(letters(s), LEAST_OF_CASE).otherwise(0)) >= \
        F.when(letters(s), LETTER_BITS).when(s["value"].rlike("^[0-9A-Fa-f]+$"), HEX_BITS).otherwise(MIXED_BITS)
    return found.withColumn("entropy", _apart("entropy", "known")).withColumn("entropy", F.filter("entropy", lambda s: unlisted(s) & loose(s))).withColumn("entropy", F.filter("entropy", dense)) \
        .select("doc_id", F.array_sort(F.concat("known", spans("entropy", 3))).alias("spans"))


def span_text(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
