"""Personal data in texts: generators propose spans, boosted trees choose among them.

Spans that pass a strict rule (e-mail addresses, IPv4 addresses, card numbers with
a right check digit, international phone numbers) always count. Looser generators
propose more: any long number and any long token with digits, which may overlap the
former. Gradient-boosted trees score these by their format and by the characters
around them, and those above a calibrated threshold are added. All of it runs as
DataFrame operations.

The trees learn from the documents themselves. Numbers are positive where a strict
rule holds as well, tokens where the text calls them a secret; the features leave
out what made the label, so that the trees find the same kind of span elsewhere.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regstream.llm.stored import stored
from regstream.sources.tables import read_table

SPAN = "struct<start:int,end:int,match:string,before:string,after:string>"

#: Possessive quantifiers, and a look at the character before, keep the search linear on long runs.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = r"\+?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+"
TOKEN = r"(?:(?<![A-Za-z0-9_-])|\G)(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+"
KINDS = ("email", "ip", "card", "phone", "number", "token")
FEATURES = ("size", "digits", "letters", "capitals", "marks", "hex", "groups", "plus", "spaced_before", "spaced_after", "quoted", "letters_before")


def find(text: Column, pattern: str, needs: str) -> Column:
    """Leftmost matches that don't overlap, as spans of characters, in a text that matches `needs` at all."""
    pieces, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    after = F.concat(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), F.array(F.lit("")))
    parts = F.arrays_zip(pieces.alias("piece"), matches.alias("match"), after.alias("after"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["piece"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match"), F.right(part["piece"], F.lit(12)).alias("before"), F.left(part["after"], F.lit(2)).alias("after"))
        return F.when(part["match"].isNull(), done).otherwise(F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans")))

    none = F.array().cast(f"array<{SPAN}>")
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(needs), found).otherwise(none)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def check_digit(digits: Column) -> Column:
    """Whether the last digit is right by the Luhn formula."""
    worth = lambda d, k: F.when(k % 2 == 0, d).otherwise(F.when(d > 4, 2 * d - 9).otherwise(2 * d))
    values = F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), lambda d, k: worth(d.cast("int"), k))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _strict(text: Column) -> dict[str, Column]:
    part = lambda p: F.length(F.regexp_replace(p, "^0+", "")) <= 3
    in_range = lambda p: part(p) & (F.regexp_replace(p, "^0+(?=.)", "").try_cast("int") <= 255)
    size = lambda m: F.length(_digits(m["match"]))
    return {
        "email": find(text, EMAIL, "@"),
        "ip": F.filter(find(text, IP, r"[0-9]\.[0-9]"), lambda m: F.forall(F.split(m["match"], r"\."), in_range)),
        "card": F.filter(find(text, CARD, r"[0-9][0-9\x20-]{10,}[0-9]"), lambda m: size(m).between(12, 19) & check_digit(_digits(m["match"]))),
        "phone": F.filter(find(text, PHONE, r"\+[0-9]"), lambda m: size(m).between(9, 15)),
    }


def propose(documents: DataFrame, key: str) -> DataFrame:
    """Arrays of the spans of each kind in each row's text, with a number for the row; computed once."""
    text = F.coalesce(F.col("text"), F.lit(""))
    loose = {"number": find(text, NUMBER, r"[0-9][\x20().0-9-]{5,}[0-9]"), "token": find(text, TOKEN, r"[A-Za-z0-9_-]{16}")}
    return stored(documents.select(F.monotonically_increasing_id().alias("row"), key, *(spans.alias(kind) for kind, spans in (_strict(text) | loose).items())))


def _candidates(proposed: DataFrame) -> DataFrame:
    """A row for each loose span with its features and, if known, its label."""
    strict = F.concat("card", "phone", "ip")
    of = lambda kind: F.transform(kind, lambda s: F.struct(F.lit(kind).alias("kind"), s.alias("span"), F.exists(strict, lambda x: (x["start"] < s["end"]) & (s["start"] < x["end"])).alias("known")))
    rows = proposed.select("row", F.explode(F.concat(of("number"), of("token"))).alias("c")).select("row", "c.kind", "c.known", "c.span.*")
    count = lambda kept, of="match": F.length(F.regexp_replace(of, f"[^{kept}]", "")).cast("double")
    named = F.lower("before").rlike(r"(token|secret|passw|key|auth)[a-z]*[\x20\"']*[=:]")
    return rows.withColumns({
        "label": F.when(F.col("kind") == "number", F.col("known")).otherwise(named).cast("double"),
        "size": F.length("match").cast("double"), "digits": count("0-9"), "letters": count("A-Za-z"), "capitals": count("A-Z"), "marks": count(r"\x20().\-_"),
        "hex": count("0-9a-f") / F.length("match"), "groups": F.size(F.split("match", r"[\x20().\-_]+")).cast("double"), "plus": F.startswith("match", F.lit("+")).cast("double"),
        "spaced_before": F.col("before").rlike(r"(^|\s)$").cast("double"), "spaced_after": F.col("after").rlike(r"^(\s|$)").cast("double"),
        "quoted": F.col("before").rlike("[\"']$").cast("double"), "letters_before": count("A-Za-z", "before"),
    })


def choose(candidates: DataFrame, sample: int = 20_000, precision: float = 0.8) -> DataFrame:
    """The candidates that boosted trees take for personal data: row, kind, start, end.

    The trees are fitted on up to `sample` candidates, the first by a hash of those with an even
    one. The threshold is the least score from which at least the share `precision` of all
    other candidates is labelled positive.
    """
    order = F.xxhash64("match", "row", "start", "kind")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep").transform(candidates).withColumn("order", order)
    even = F.pmod("order", F.lit(2)) == 0
    drawn = stored(vectors.where(even).orderBy("order").limit(sample).select("order", "features", "label"))
    none = candidates.select("row", "kind", "start", "end").where(F.lit(False))
    if drawn.select("label").distinct().count() < 2:
        return none
    model = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=7, cacheNodeIds=False).fit(drawn.select("features", "label"))
    last = drawn.agg(F.max("order")).first()[0]
    score = F.round(vector_to_array("probability")[1], 2)
    scored = stored(model.transform(vectors).select("row", "kind", "start", "end", "label", score.alias("score"), (even & (F.col("order") <= last)).alias("fitted")))
    steps = scored.where("not fitted").groupBy("score").agg(F.sum("label").alias("right"), F.count("*").alias("n")).orderBy(F.desc("score")).collect()
    right = n = 0.0
    threshold = None
    for step in steps:  # a hundred and one at most
        right, n = right + step["right"], n + step["n"]
        threshold = step["score"] if right >= precision * n else threshold
    return scored.where(F.col("score") >= threshold).select("row", "kind", "start", "end") if threshold is not None else none


def personal_data(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row for each row of `documents` (key, text), with the personal data in its whole text.

    Columns: key, n_email, n_ip, n_card, n_phone (spans by the strict rules),
    base_sha256 (digest of these spans), spans (these and the chosen ones that don't
    overlap them). A span is written kind:start:end, in characters from 0, the end
    exclusive. A NULL or empty text has none; equal rows get equal results; no
    documents give no rows.
    """
    proposed = propose(documents, key)
    ranked = lambda kind, spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end")))
    strict = F.concat(*(ranked(kind, kind) for kind in KINDS[:4]))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    added = choose(_candidates(proposed)).groupBy("row").agg(F.collect_list(F.struct("start", rank.alias("rank"), "end")).alias("added"))
    written = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.array(*map(F.lit, KINDS))[s["rank"]], s["start"], s["end"])), ",")
    apart = F.filter(F.coalesce("added", F.array()), lambda s: ~F.exists("strict", lambda x: (x["start"] < s["end"]) & (s["start"] < x["end"])))
    rows = proposed.withColumn("strict", strict).join(added, "row", "left")
    return rows.select(key, *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]), F.sha2(written("strict"), 256).alias("base_sha256"), written(F.concat("strict", apart)).alias("spans"))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document."""
    return personal_data(read_table(spark, base, "documents"))
