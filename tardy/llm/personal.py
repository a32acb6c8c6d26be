"""Personal data in texts: fixed formats, and further spans that boosted trees accept."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardy.session import read_table

KINDS = ("email", "ip", "card", "phone")

#: Base formats. The look-behinds and possessive loops only keep long runs of
#: characters from being tried again at each of them; \G is where the last match ended.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a format to be searched at all.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){11}", "phone": r"\+[0-9]"}
#: Formats of high recall, whose matches overlap and are often wrong: kind, pattern and hint.
WIDE = (
    (
        "email",
        r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+\x20?(?:@|\(at\)|\[at\])\x20?[a-z0-9-]{1,63}+(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[a-z0-9-]{2,63}+){1,5}",
        r"(?i)@|[(\[]at[)\]]",
    ),
    ("card", r"(?<![0-9A-Za-z.])[0-9](?:[\x20./_-]?[0-9]){11,18}(?![0-9A-Za-z])", r"[0-9](?:[\x20./_-]?[0-9]){11}"),
    ("phone", r"(?<![0-9A-Za-z.])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,14}(?![0-9A-Za-z])", r"[0-9](?:[\x20().-]{0,2}[0-9]){6}"),
    ("phone", r"(?<![0-9A-Za-z.])\(?[0-9]{2,4}\)?[\x20.-]\x20?[0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9A-Za-z])", r"[0-9]{3}[\x20.-][0-9]{3}"),
)
#: Words that announce a number or an address.
CUES = r"(?i)\b(?:phone|tel|telephone|call|fax|mobile|cell|mail|e-mail|email|contact|card|visa|mastercard|credit)\b"

#: Share of the accepted spans without a base form that must be personal data, as estimated from all candidates.
PRECISION = 0.9

#: Columns that tell where a candidate stands; those that are alike in all others look alike.
PLACE = ("doc_id", "text_hash", "start", "end", "found")

SPANS = "array<struct<start:int,end:int,kind:string,text:string>>"
#: The same with up to 24 characters before the span.
PLACED = "array<struct<start:int,end:int,kind:string,text:string,before:string>>"


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a number of up to 19 digits ends in its right check digit."""
    padded = F.lpad(number, 19, "0")
    total = F.lit(0)
    for k in range(1, 20):
        digit = F.substring(padded, k, 1).cast("int")
        total = total + (digit if k % 2 else 2 * digit - F.when(digit > 4, 9).otherwise(0))
    return total % 10 == 0


def valid(kind: str, text: Column) -> Column:
    """The checks that a match of a base format must pass."""
    n = F.length(digits(text))
    if kind == "ip":
        return text.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})(?:\.|$)){4}$")
    if kind == "card":
        return n.between(12, 19) & F.when(n.between(12, 19), luhn(digits(text))).otherwise(False)
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def spans(text: Column, kind: str, pattern: str, hint: str) -> Column:
    """Every leftmost match of the pattern with its place in code points.

    Matches lie between the pieces that the same pattern splits the text into.
    Spans gather in runs of 256, so that texts with very many don't copy a
    growing list at each one.
    """
    both = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"), F.split(text, pattern, -1).alias("before"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(PLACED).alias("run"), F.array().cast(f"array<{PLACED}>").alias("runs"))

    def add(so_far: Column, x: Column) -> Column:
        begin, full = so_far["at"] + F.length(x["before"]), F.size(so_far["run"]) == 256
        end = begin + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.array(F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), x["match"].alias("text"), F.right(x["before"], F.lit(24)).alias("before")))
        return F.struct(
            end.alias("at"),
            F.when(full, span).otherwise(F.concat(so_far["run"], span)).alias("run"),
            F.when(full, F.concat(so_far["runs"], F.array(so_far["run"]))).otherwise(so_far["runs"]).alias("runs"),
        )

    found = F.aggregate(both, start, add, lambda s: F.flatten(F.concat(s["runs"], F.array(s["run"]))))
    return F.when(text.rlike(hint), F.filter(found, lambda s: s["text"].isNotNull())).otherwise(F.array().cast(PLACED))


def base_spans(text: Column) -> Column:
    """Spans of the four base formats that pass their checks, by start, then kind."""
    return in_order(F.concat(*(F.filter(spans(text, k, BASE[k], HINTS[k]), partial(_passes, k)) for k in KINDS)))


def _passes(kind: str, span: Column) -> Column:
    return valid(kind, span["text"])


def in_order(found: Column) -> Column:
    rank = {k: i for i, k in enumerate(KINDS)}
    keyed = F.transform(found, lambda s: F.struct(s["start"], sum((F.when(s["kind"] == k, i).otherwise(0) for k, i in rank.items()), F.lit(0)).alias("rank"), s["end"], s["kind"], s["text"]))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"], s["end"], s["kind"], s["text"]))


def _usual(kind: Column, text: Column) -> Column:
    """A span in the spelling that variants share: addresses with signs for words, cards with spaces, phone numbers without a country code."""
    address = F.regexp_replace(F.regexp_replace(text, r"(?i)\x20?(?:@|[(\[]at[)\]])\x20?", "@"), r"(?i)\x20?(?:\.|[(\[]dot[)\]])\x20?", ".")
    local = F.regexp_replace(text, r"^[0-9]{1,3}(?:[\x20.-]|(?=\())(?=\(?[0-9]{2,4}\)?[\x20.-]{1,2}[0-9]{3,4}[\x20.-][0-9]{3,4}$)", "")
    return F.when(kind == "email", address).when(kind == "card", F.regexp_replace(text, "[./_-]", " ")).otherwise(local)


def candidates(docs: DataFrame) -> DataFrame:
    """Matches of the wide formats with what stands around them: format and context features, and a label.

    Numbers that fail the check digit of cards are no candidates for cards.

    A candidate is labelled personal data if it is a whole base match (of a
    phone number, the plus sign before it included). The features describe the
    usual spelling and leave out what decides that (the plus sign, the at sign,
    the separators of cards), so the trees learn how such data looks and where
    it stands.
    """
    found = F.concat(*(spans(F.col("text"), *wide) for wide in WIDE))
    text, kind, before = F.col("found"), F.col("kind"), F.col("before")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), found.alias("spans"))
    rows = rows.select("doc_id", "text_hash", F.inline("spans")).withColumnRenamed("text", "found")
    rows = rows.where((kind != "card") | valid("card", text)).withColumn("usual", _usual(kind, text))
    usual = F.col("usual")
    number, groups = digits(usual), F.split(usual, "[^0-9A-Za-z]+")
    base = F.when(kind == "email", text.rlike(f"^{BASE['email']}$")).when(kind == "card", text.rlike(f"^{BASE['card']}$"))
    features = {
        **{f"is_{k}": (kind == k) for k in KINDS},
        "n_digits": F.length(number),
        "n_chars": F.length(usual),
        "n_groups": F.size(groups),
        "first_group": F.length(groups[0]),
        "last_group": F.length(F.element_at(groups, -1)),
        "brackets": usual.contains("("),
        "dashes": usual.contains("-"),
        "dots": usual.contains("."),
        "spaces": usual.contains(" "),
        "distinct_digits": F.size(F.array_distinct(F.split(number, ""))),
        "cue": before.rlike(CUES),
    }
    label = base.otherwise(before.rlike(r"\+(?:[0-9]{1,3}[\x20.-]?)?$") & F.length(number).between(7, 15))
    return rows.select("doc_id", "text_hash", "start", "end", "kind", "found", label.cast("double").alias("label"), *(x.cast("double").alias(n) for n, x in features.items()))


@dataclass(frozen=True)
class Selector:
    """Boosted trees and, for each kind, the probability from which a candidate is accepted."""

    trees: GBTClassificationModel
    thresholds: dict[str, float]


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[c for c in rows.columns if c not in {*PLACE, "kind", "label", "n"}], outputCol="features", handleInvalid="keep").transform(rows)


def thresholds(judged: DataFrame, precision: float = PRECISION) -> dict[str, float]:
    """For each kind, the lowest probability from which on candidates without a base form are personal data, at ``precision``.

    ``judged`` has ``kind``, ``label``, the trees' probability ``p`` and the
    number ``n`` of such candidates. The label says that a candidate has a base
    form, not that others are wrong. If personal data has one with chance c,
    whatever it looks like, then c is the mean probability of the labelled
    candidates, and p / c the share of personal data among candidates that look
    alike. Kinds that never reach the precision are left out.
    """
    alike = judged.groupBy("kind", "p").agg(F.sum(F.col("n") * F.col("label")).alias("labelled"), F.sum(F.col("n") * (1 - F.col("label"))).alias("rest"))
    kind, down = Window.partitionBy("kind"), Window.partitionBy("kind").orderBy(F.desc("p"))
    alike = alike.withColumn("c", F.try_divide(F.sum(F.col("p") * F.col("labelled")).over(kind), F.sum("labelled").over(kind)))
    rest = alike.where("rest > 0 and c is not null").withColumn("chance", F.least(F.lit(1.0), F.col("p") / F.col("c")))
    reached = rest.withColumn("share", F.sum(F.col("chance") * F.col("rest")).over(down) / F.sum("rest").over(down))
    return {row.kind: row.least for row in reached.where(F.col("share") >= precision).groupBy("kind").agg(F.min("p").alias("least")).collect()}


def train_selector(found: DataFrame) -> Selector | None:
    """Fit trees on all candidates and set each kind's threshold on all of them.

    Candidates that look alike are one row, weighted by their number, so the
    rows to learn from grow far slower than the texts. Where candidates are so
    few that the trees know single ones by heart, those with a base form get
    higher probabilities than their lookalikes, and less is accepted, not more.

    A kind that never reaches ``PRECISION`` accepts nothing. Without candidates
    of both labels there is nothing to learn: None.
    """
    looks = [c for c in found.columns if c not in PLACE]
    alike = found.groupBy(*looks).agg(F.count("*").cast("double").alias("n"))
    # the trees go over these rows many times: no more partitions than cores, in an order that repeats
    alike = alike.coalesce(found.sparkSession.sparkContext.defaultParallelism).sortWithinPartitions(*looks)
    alike = _assembled(alike).select("kind", "label", "n", "features").cache()
    try:
        if alike.select("label").distinct().count() < 2:
            return None
        trees = GBTClassifier(maxIter=10, maxDepth=4, seed=1, weightCol="n").fit(alike)
        return Selector(trees, thresholds(trees.transform(alike).select("kind", "label", "n", vector_to_array("probability")[1].alias("p"))))
    finally:
        alike.unpersist()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data: ``doc_id, base, added``, one row per input row.

    ``base`` holds email addresses, IPv4 addresses, payment cards and phone
    numbers in their fixed formats. Wide formats propose further spans; those
    that boosted trees accept and that touch no base span are ``added``, the
    longest first where they overlap each other. Spans have start, end
    (exclusive, in code points), kind and text. A null or empty text has none;
    equal rows have equal spans. Long texts take time in proportion to their
    length, unless they hold many thousands of matches. All of the work is done
    by DataFrame functions.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = candidates(texts)
    selector = train_selector(found)
    rows = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), base_spans(F.col("text")).alias("base"))
    if selector is None or not selector.thresholds:
        return rows.select("doc_id", "base", F.array().cast(SPANS).alias("added"))
    needed = F.element_at(F.create_map(*(F.lit(x) for item in selector.thresholds.items() for x in item)), F.col("kind"))
    judged = selector.trees.transform(_assembled(found)).where(vector_to_array("probability")[1] >= needed)
    accepted = judged.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "end", "kind", F.col("found").alias("text"))).alias("more"))
    both = rows.join(accepted, ["doc_id", "text_hash"], "left")
    both = both.withColumn("free", F.filter("more", lambda s: F.forall("base", lambda t: _apart(s, t))))
    added = F.filter("free", lambda s: F.forall("free", lambda t: _apart(s, t) | (_rank(s) <= _rank(t))))
    return both.select("doc_id", "base", F.coalesce(in_order(added), F.array().cast(SPANS)).alias("added"))


def _apart(s: Column, t: Column) -> Column:
    return (s["end"] <= t["start"]) | (t["end"] <= s["start"])


def _rank(s: Column) -> Column:
    """Longer spans come first, then earlier ones."""
    return F.struct(s["start"] - s["end"], s["start"], s["kind"])


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in `documents`: counts of the base formats and the places of all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    counts = [F.size(F.array_remove(F.col("base.kind"), k)) for k in KINDS]
    counts = [(F.size("base") - others).cast("long").alias(f"n_{k}") for k, others in zip(KINDS, counts, strict=True)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(in_order(F.concat("base", "added"))).alias("spans"))
