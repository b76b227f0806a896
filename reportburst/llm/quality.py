"""Quality rules: robust multivariate outliers among text statistics, per language and source.

Each text has five statistics. For every language and source, a centre and covariance are estimated by the
minimum covariance determinant: the three quarters of texts that lie closest together count, found by repeating
"estimate, then keep the closest" from medians. Texts far from the centre in Mahalanobis distance are rejected.
Everything is DataFrame expressions; per group only moments and quantiles are gathered, with partial sums.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportburst.llm.storage import read_table, stored

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
REPEAT_PCT = 20
CORE = 0.75          # share of a group's texts that its estimate rests on
STEPS = 4
SPREAD = 0.3         # added to every feature's standard deviation, so that constant ones don't reject small changes
MEDIAN_CHI2 = 4.351  # of five squared standard normal variables
FAR_CHI2 = 40.0      # texts beyond are rejected
SMALL_GROUP = 20     # texts; fewer hardly show how five statistics vary together: such groups of a language share an estimate
FEATURES = ["x0", "x1", "x2", "x3", "x4"]


def _window_hashes() -> Column:
    """A hash of the five words from each position on."""
    return F.expr(f"""if(n_words < {WINDOW}, cast(array() as array<bigint>), slice(transform(words, (w, i) -> xxhash64(
        w, {', '.join(f'get(words, i + {k})' for k in range(1, WINDOW))})), 1, greatest(n_words - {WINDOW - 1}, 0)))""")


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` for ``text``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    solid = F.translate(text, SPACE, "")
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.translate(x, SPACE, "") != "")
    words = F.split(F.btrim(text, F.lit(SPACE)), r"[\x20\x09-\x0D]+", -1)
    counted = docs.withColumns({
        "word_chars": F.length(solid).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "lines": lines, "words": words})
    counted = counted.withColumns({
        "n_words": F.when(F.col("word_chars") > 0, F.size("words")).otherwise(0),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")}).drop("lines")
    hashed = counted.withColumn("windows", _window_hashes()).drop("words")
    # Only texts with a repeated window need their places: sort windows with their places, keep those equal to a
    # neighbour, and add up how many words each covers before the next one starts.
    places = F.expr("""if(size(array_distinct(windows)) = size(windows), cast(array() as array<struct<h:bigint,i:int>>),
        sort_array(transform(windows, (h, i) -> struct(h, i))))""")
    repeated = F.expr("""sort_array(transform(filter(places, (p, k) -> p.h <=> get(places, k - 1).h or p.h <=> get(places, k + 1).h),
        p -> p.i))""")
    covered = F.expr(f"""aggregate(transform(repeated, (p, k) -> least({WINDOW}, coalesce(get(repeated, k + 1) - p, {WINDOW}))), 0L,
        (total, n) -> total + n)""")
    return hashed.withColumn("places", places).drop("windows").withColumn("repeated", repeated).drop("places").withColumn(
        "n_repeat_words", covered).drop("repeated").withColumn("n_words", F.col("n_words").cast("long"))


def _features() -> dict[str, Column]:
    """Statistics on scales where good texts of a source lie in one cloud."""
    def share(part: str, whole: str, times: int) -> Column:
        return F.log1p(times * F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    values = [F.log1p("n_words"), F.log1p(F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))),
              share("n_symbols", "word_chars", 100), share("n_dup_lines", "n_words", 10), share("n_repeat_words", "n_words", 10)]
    return dict(zip(FEATURES, values))


def _estimate(rows: DataFrame) -> DataFrame:
    """Per group the mean ``m`` and the Cholesky factor ``l`` of the covariance."""
    pairs = list(combinations_with_replacement(range(len(FEATURES)), 2))
    moments = rows.groupBy("group").agg(
        *(F.avg(x).alias(f"m{i}") for i, x in enumerate(FEATURES)),
        *(F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c{j}{i}") for i, j in pairs))
    for i, j in pairs:  # column by column
        rest = F.col(f"c{j}{i}") + (SPREAD ** 2 if i == j else 0.0)
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        moments = moments.withColumn(f"l{j}{i}", F.sqrt(rest) if i == j else rest / F.col(f"l{i}{i}"))
    return stored(moments.drop(*(f"c{j}{i}" for i, j in pairs)), "estimates")


def _distances(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with their squared Mahalanobis distance ``d`` from their group's centre."""
    out = rows.join(estimates, "group")
    for i, x in enumerate(FEATURES):
        rest = F.col(x) - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"z{k}")
        out = out.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    return out.withColumn("d", sum((F.col(f"z{i}") ** 2 for i in range(1, len(FEATURES))), F.col("z0") ** 2)).select(
        *rows.columns, "d")


def _core(rows: DataFrame) -> DataFrame:
    """The rows of each group that are closest to its centre."""
    reach = rows.groupBy("group").agg(F.percentile_approx("d", CORE, 1000).alias("reach"))
    return rows.join(reach, "group").where("d <= reach")


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     source_col: str = "source") -> DataFrame:
    """One row per document: ``id_col``, the five statistics, ``base_failed``, ``distance`` and ``kept``.

    Texts of fewer than 10 words, or with over 20 % of their words in repeated windows, fail the base rules and
    take no part in the estimates; null, empty and blank texts are among them. The others are kept unless
    they lie far from their language and source. A null language or source is a value like others. Repeated
    rows are judged each; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                        F.col(source_col).alias("source"))
    judged = text_statistics(texts).drop("text").withColumn(
        "base_failed", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {REPEAT_PCT} * n_words"))
    judged = stored(judged.withColumns(_features()).withColumn("row", F.monotonically_increasing_id()), "statistics")
    passed = judged.where("not base_failed")
    no_lang = F.col("lang").isNull()  # hashes skip nulls
    sizes = passed.groupBy("lang", "source").count().select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"),
        F.when(F.col("count") >= SMALL_GROUP, F.xxhash64("lang", no_lang, "source", F.col("source").isNull())).otherwise(
            F.xxhash64("lang", no_lang)).alias("group"))
    rows = passed.join(sizes, passed["lang"].eqNullSafe(sizes["_lang"]) & passed["source"].eqNullSafe(sizes["_source"])).select(
        "row", "group", *FEATURES)

    middle = rows.groupBy("group").agg(*(F.percentile_approx(x, 0.5, 1000).alias(f"m{i}") for i, x in enumerate(FEATURES)))
    start = rows.join(stored(middle, "medians"), "group").withColumn(
        "d", sum((F.abs(F.col(x) - F.col(f"m{i}")) for i, x in enumerate(FEATURES)), F.lit(0.0))).select(*rows.columns, "d")
    estimates = _estimate(_core(start))
    for _ in range(STEPS):
        estimates = _estimate(_core(_distances(rows, estimates)))
    far = _distances(rows, estimates)
    # The closest texts spread less than all good ones: widen the covariance until the median distance is as expected.
    scale = far.groupBy("group").agg(F.greatest(F.percentile_approx("d", 0.5, 1000) / MEDIAN_CHI2, F.lit(1.0)).alias("scale"))
    far = far.join(stored(scale, "scales"), "group").select("row", (F.col("d") / F.col("scale")).alias("distance"))
    return judged.join(far, "row", "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "distance", (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= FAR_CHI2)).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts for all documents."""
    return quality_verdicts(read_table(spark, folder, "documents"))
