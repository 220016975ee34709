"""Personal data in text: patterns propose spans, boosted trees decide on the doubtful ones.

Wide patterns find everything that might be an e-mail address, IP address, card or phone
number. Matches that pass the kind's own check are certain. They also teach gradient-boosted trees what
certain ones look like by format and context, without the check itself. The trees then
score the remaining candidates, and a threshold per kind, set for a wanted precision on all
candidates that a check can judge, adds the likely ones. All of it is DataFrame and SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.llm.rows import free_name, numbered
from tickline.sources.tables import fresh_location, read_table

KINDS = ("email", "ip", "card", "phone")

#: What a base match of each kind looks like. Runs are possessive and only start where a
#: run or a search starts, so that each text is read once, however long its runs are.
_RUN = r"(?:\G|(?<![{0}]))[{0}]++"
PATTERNS = {
    "email": _RUN.format("A-Za-z0-9._%+-") + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _RUN.format("0-9") + r"\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Wider patterns: written-out addresses and numbers without a country code.
WIDE = {
    "email": r"(?i)\b[a-z0-9._%+-]{1,64}+ ?[\[(]at[\])] ?[a-z0-9-]{1,63}+(?: ?(?:\.|[\[(]dot[\])]) ?[a-z0-9-]{1,63}+){1,8}+",
    "phone": r"(?<![0-9+])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
_CUE = {"email": "@", "ip": ".", "phone": "+"}

#: Candidates that the trees learn from at most, and the wanted precision of added spans.
TRAIN_ROWS, PRECISION = 20_000, 0.98
#: Scores are cut to this many steps, so that thresholds come from a short table however many candidates there are.
_STEPS = 10_000
_CONTEXT = 24
_FEATURES = ("kind_no", "wide", "length", "digits", "letters", "signs", "groups", "longest_group", "before_space", "after_space", "cue_word")


def _matches(text: Column, kind: str, pattern: str, wide: bool) -> Column:
    """One struct per match: the gap since the last match, the match, and the text around it."""
    some = F.contains(text, F.lit(_CUE[kind])) if kind in _CUE and not wide else F.lit(True)
    gaps = F.when(some, F.split(text, pattern, -1))
    found = F.when(some, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    around = F.transform(
        found,
        lambda m, i: F.struct(
            F.lit(KINDS.index(kind)).alias("kind_no"), F.lit(int(wide)).alias("wide"), i.alias("place"), m.alias("match"),
            F.length(F.get(gaps, i)).alias("gap"), F.right(F.get(gaps, i), F.lit(_CONTEXT)).alias("before"),
            F.left(F.get(gaps, i + 1), F.lit(1)).alias("after"),
        ),
    )
    return F.coalesce(around, F.array().cast("array<struct<kind_no:int,wide:int,place:int,match:string,gap:int,before:string,after:string>>"))


def _is_valid(match: Column, kind_no: Column) -> Column:
    """The checks of each kind on a match of its base pattern."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    n = F.length(digits)
    small = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])?"
    address = match.rlike(rf"^{small}(?:\.{small}){{3}}$")
    card = F.when(n.between(14, 19), F.call_function("luhn_check", digits)).otherwise(False)
    return F.when(kind_no == 0, True).when(kind_no == 1, address).when(kind_no == 2, card).otherwise(n.between(10, 15))


def candidates(documents: DataFrame) -> DataFrame:
    """One row per proposed span with its features, and one row with a null ``start`` per document without any.

    ``row`` numbers the documents, so that repeated ids stay apart.
    Offsets count characters; ``stop`` is exclusive.
    """
    text = F.coalesce("text", F.lit(""))
    lists = [_matches(text, k, p, False) for k, p in PATTERNS.items()] + [_matches(text, k, p, True) for k, p in WIDE.items()]
    numbered = documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    rows = numbered.select("doc_id", "row", F.explode_outer(F.concat(*lists)).alias("m")).select("doc_id", "row", "m.*")
    one_text = Window.partitionBy("row", "kind_no", "wide").orderBy("place")
    stop = F.sum(F.col("gap") + F.length("match")).over(one_text)
    # a written-out address is judged by what it stands for
    at_sign = F.regexp_replace("match", r"(?i) ?[\[(]at[\])] ?", "@")
    plain = F.when((F.col("wide") == 1) & (F.col("kind_no") == 0), F.regexp_replace(at_sign, r"(?i) ?(?:\.|[\[(]dot[\])]) ?", ".")).otherwise(F.col("match"))
    rows = rows.withColumn("plain", plain)
    count = lambda pattern: F.length("plain") - F.length(F.regexp_replace("plain", pattern, ""))
    groups = F.split(F.col("plain"), "[^A-Za-z0-9]+")
    return rows.select(
        "doc_id", "row", "kind_no", "wide", (stop - F.length("match")).alias("start"), stop.alias("stop"),
        (F.col("match").isNotNull() & (F.col("wide") == 0) & _is_valid(F.col("match"), F.col("kind_no"))).alias("certain"),
        ((F.col("kind_no") != 0) | F.col("plain").rlike(r"\.[A-Za-z]{2,}$")).alias("sound"),
        F.least(F.length("plain"), F.lit(99)).alias("length"), F.least(count("[0-9]"), F.lit(99)).alias("digits"),
        F.least(count("[A-Za-z]"), F.lit(99)).alias("letters"), F.least(count("[^A-Za-z0-9]"), F.lit(99)).alias("signs"),
        F.least(F.size(groups), F.lit(20)).alias("groups"),
        F.least(F.array_max(F.transform(groups, F.length)), F.lit(99)).alias("longest_group"),
        F.col("before").rlike(r"(^|\s)$").cast("int").alias("before_space"), F.col("after").rlike(r"^(\s|$)").cast("int").alias("after_space"),
        F.col("before").rlike("(?i)mail|phone|tel|call|card|visa|fax|mobil|contact").cast("int").alias("cue_word"),
    )


def judged(proposed: DataFrame) -> DataFrame:
    """Proposed spans with ``chosen``: certain ones, and doubtful ones that the trees find likely.

    The trees see a bounded sample of each kind's candidates, chosen by a hash of their document. All
    candidates then give each kind the lowest score from which on the wanted share was certain; a kind without a certain
    span adds nothing. An e-mail address counts as an example, and is added, only if its domain ends in letters.
    """
    spans = proposed.where("start IS NOT NULL AND wide = 0").withColumn("label", (F.col("certain") & F.col("sound")).cast("double"))
    path = fresh_location(proposed.sparkSession, "span-sample")
    order = F.xxhash64("doc_id", "kind_no", "start")
    samples = [spans.where(F.col("kind_no") == k).orderBy(order, "row").limit(TRAIN_ROWS // len(KINDS)) for k in range(len(KINDS))]
    reduce(DataFrame.unionByName, samples).write.parquet(path)
    sample = proposed.sparkSession.read.parquet(path)
    labels = [r.label for r in sample.select("label").distinct().collect()]
    assemble = VectorAssembler(inputCols=list(_FEATURES), outputCol="features", handleInvalid="keep")
    trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=8, maxDepth=4, maxBins=32, seed=11, cacheNodeIds=False)
    model = trees.fit(assemble.transform(sample)) if len(labels) == 2 else None

    def scored(rows: DataFrame) -> DataFrame:
        if model is None:
            return rows.withColumn("likely", F.lit(max(labels, default=0.0)))
        out = model.transform(assemble.transform(rows))
        return out.withColumn("likely", F.floor(vector_to_array("probability")[1] * _STEPS) / _STEPS).drop("features", "rawPrediction", "probability", "prediction")

    above = Window.partitionBy("kind_no").orderBy(F.desc("likely"))
    steps = scored(spans).groupBy("kind_no", "likely").agg(F.sum("label").alias("right"), F.count("label").alias("n"))
    limits = (
        steps.withColumn("share", F.sum("right").over(above) / F.sum("n").over(above))
        .where(F.col("share") >= PRECISION).groupBy("kind_no").agg(F.min("likely").alias("least")).collect()
    )
    least = F.lit(2.0)
    for r in limits:
        least = F.when(F.col("kind_no") == r.kind_no, F.lit(float(r.least))).otherwise(least)
    return scored(proposed.fillna(0, list(_FEATURES))).withColumn("chosen", F.col("certain") | (F.col("sound") & (F.col("likely") >= least))).drop("likely")


def personal_spans(documents: DataFrame) -> DataFrame:
    """doc_id, ``base`` and ``spans`` of every document: lists of (start, kind_no, stop) in order.

    ``base`` has the certain spans, ``spans`` also those that the trees add where they touch no certain one.
    Null and empty texts have none. Spans of one kind never overlap in ``base``.
    """
    path = fresh_location(documents.sparkSession, "span-candidates")
    candidates(documents).write.parquet(path)
    spans = judged(documents.sparkSession.read.parquet(path))
    in_text = Window.partitionBy("row").orderBy("start", F.desc("certain"), "kind_no", "stop")
    earlier = F.max(F.when(F.col("certain"), F.col("stop"))).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    added = F.max(F.when(F.col("chosen"), F.col("stop"))).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(F.col("certain"), F.col("start"))).over(in_text.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(earlier, F.lit(0)) <= F.col("start")) & (F.coalesce(added, F.lit(0)) <= F.col("start")) & (F.coalesce(later, F.col("stop")) >= F.col("stop"))
    entry = F.struct("start", "kind_no", F.col("stop"))
    return (
        spans.withColumn("free", free).groupBy("row").agg(
            F.first("doc_id").alias("doc_id"),
            F.array_sort(F.collect_list(F.when(F.col("certain"), entry))).alias("base"),
            F.array_sort(F.collect_list(F.when(F.col("start").isNotNull() & F.col("chosen") & (F.col("certain") | F.col("free")), entry))).alias("spans"),
        ).drop("row")
    )


def redact(documents: DataFrame) -> DataFrame:
    """Documents whose personal data is replaced by the kind in angle brackets; all else stays as it is.

    Texts are cut at their spans from left to right; of two that overlap, the part already replaced is skipped.
    Every row is judged by its own text, whether its doc_id is null, repeated or neither. Null texts stay null.
    """
    rows, row = numbered(documents)
    found = personal_spans(rows.select(F.col(row).alias("doc_id"), "text")).where(F.size("spans") > 0)
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    name = free_name(rows, "personal_spans")
    joined = rows.join(found.select(F.col("doc_id").alias(row), F.col("spans").alias(name)), row, "left")
    reached = lambda i: F.coalesce(F.array_max(F.transform(F.slice(F.col(name), 1, i), lambda s: s["stop"])), F.lit(0))
    parts = F.transform(
        F.col(name),
        lambda s, i: F.concat(F.substring(F.col("text"), (reached(i) + 1).cast("int"), F.greatest(s["start"] - reached(i), F.lit(0)).cast("int")), F.get(names, s["kind_no"])),
    )
    rest = F.substring(F.col("text"), (F.array_max(F.transform(F.col(name), lambda s: s["stop"])) + 1).cast("int"), F.length("text"))
    text = F.when(F.col(name).isNull(), F.col("text")).otherwise(F.concat(F.array_join(parts, ""), rest))
    return joined.withColumn("text", text).select(*documents.columns)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and place of personal data in every document."""
    kinds = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind_no"]), s["start"], s["stop"])), ",")
    count = lambda k: F.size(F.filter("base", lambda s: s["kind_no"] == k)).cast("long")
    return personal_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
        F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )
