"""Ranking metrics of PD scores: capture curves, ROC-AUC, KS and quantile buckets.

Running totals over scores sorted within a score run are computed without a
window over a whole run: approximate quantiles of a run's distinct scores
split it into ranges of about equal size, range totals form a small table
whose running sums give each range's offset, and the running total inside a
range is a window over that range only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerrisk.functions import is_finite

RUN = ["model_id", "score_date"]
SCORE_KEY = ["account_id", "score_date", "model_id"]
# Ranges into which each run's distinct scores are split for running totals.
SCORE_RANGES = 256
DECILES = [i / 10 for i in range(11)]


def dedup_scores(scores: DataFrame, key: list[str] | None = None, order: str = "score_id") -> DataFrame:
    """One row per score key, keeping the row with the lowest ``score_id``."""
    key = key or SCORE_KEY
    cols = [c for c in scores.columns]
    return (scores.groupBy(*key).agg(F.min_by(F.struct(*cols), F.col(order)).alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in cols]))


def valid_pd(score: str = "pd"):
    return is_finite(score) & (F.col(score) >= 0) & (F.col(score) <= 1)


def valid_scores(scores: DataFrame, score: str = "pd") -> DataFrame:
    """Rows with a finite pd in [0, 1], one per score key (an unusable copy never hides a usable one)."""
    return dedup_scores(scores.where(valid_pd(score)))


def scored_set(scores: DataFrame, score: str = "pd", label: str = "observed_default_flag") -> DataFrame:
    """Valid scores with a known outcome, one per score key."""
    return valid_scores(scores.where(F.col(label).isNotNull()), score)


def with_score_range(distinct: DataFrame, runs: list[str], score: str, ranges: int = SCORE_RANGES) -> DataFrame:
    """Add ``_range``, which rises with the score and splits each run's distinct scores about evenly.

    The limits only decide which task ranks a score, so their error never
    shows in a result.
    """
    shares = [i / ranges for i in range(1, ranges)]
    limits = distinct.groupBy(*runs).agg(F.percentile_approx(score, shares, 10 * ranges).alias("_limits"))
    return (distinct.join(limits, runs)
            .withColumn("_range", F.size(F.filter("_limits", lambda limit: limit < F.col(score))))
            .drop("_limits"))


def capture_table(scored: DataFrame, runs: list[str] | None = None, score: str = "pd",
                  label: str = "observed_default_flag", ranges: int = SCORE_RANGES) -> DataFrame:
    """Per run and distinct score: counts and running counts of positives and negatives at or above it.

    Columns: runs, score, ``pos``, ``neg``, ``cum_pos``, ``cum_neg``, ``total_pos``, ``total_neg``.
    Equal scores form one row, so the result never depends on row order.
    """
    runs = list(runs if runs is not None else RUN)
    per = scored.groupBy(*runs, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("long").alias("neg"),
    )
    per = with_score_range(per, runs, score, ranges)
    totals = per.groupBy(*runs, "_range").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    before = Window.partitionBy(*runs).orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*runs)
    offsets = totals.select(
        *runs, "_range",
        F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"),
        F.sum("_bp").over(whole).alias("total_pos"),
        F.sum("_bn").over(whole).alias("total_neg"),
    )
    inside = Window.partitionBy(*runs, "_range").orderBy(F.col(score).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (per.join(offsets, [*runs, "_range"])
            .select(*runs, score, "pos", "neg",
                    (F.col("_op") + F.sum("pos").over(inside)).alias("cum_pos"),
                    (F.col("_on") + F.sum("neg").over(inside)).alias("cum_neg"),
                    "total_pos", "total_neg"))


def cumulative_capture(scored: DataFrame, runs: list[str] | None = None, score: str = "pd",
                       label: str = "observed_default_flag") -> DataFrame:
    """Shares of the run's defaulters and non-defaulters with a score at or above each distinct score."""
    runs = list(runs if runs is not None else RUN)
    cap = capture_table(scored, runs, score, label)
    def share(cum, tot):
        return F.when(F.col(tot) > 0, F.col(cum) / F.col(tot))
    return cap.select(*runs, score, F.col("pos").alias("defaults"), F.col("neg").alias("non_defaults"),
                      share("cum_pos", "total_pos").alias("cum_default_share"),
                      share("cum_neg", "total_neg").alias("cum_non_default_share"))


def auc_ks(scored: DataFrame, runs: list[str] | None = None, score: str = "pd",
           label: str = "observed_default_flag") -> DataFrame:
    """Per run: positives, negatives, ROC-AUC (ties count one half) and KS over distinct scores.

    AUC = sum(pos x (N - cum_neg + neg / 2)) / (P x N); KS = max |cum_pos / P - cum_neg / N|.
    Both are NULL when a class is empty.
    """
    runs = list(runs if runs is not None else RUN)
    cap = capture_table(scored, runs, score, label)
    p = F.col("total_pos")
    n = F.col("total_neg")
    term = F.col("pos") * (n - F.col("cum_neg") + F.col("neg") / 2.0)
    gap = F.abs(F.col("cum_pos") / p - F.col("cum_neg") / n)
    agg = cap.groupBy(*runs).agg(
        F.first("total_pos").alias("positives"), F.first("total_neg").alias("negatives"),
        F.sum(term).alias("_area"), F.max(F.when((p > 0) & (n > 0), gap)).alias("_ks"))
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return agg.select(*runs, "positives", "negatives",
                      F.when(both, F.col("_area") / (F.col("positives") * F.col("negatives"))).alias("roc_auc"),
                      F.when(both, F.col("_ks")).alias("ks"))


def with_all_runs(metrics: DataFrame, runs_table: DataFrame, runs: list[str], fill: dict | None = None) -> DataFrame:
    """Every run present in ``runs_table``, with NULL (or ``fill``) measures where it has no scored rows."""
    out = runs_table.select(*runs).distinct().join(metrics, runs, "left")
    return out.fillna(fill) if fill else out


def quantile_edges(valid: DataFrame, runs: list[str] | None = None, score: str = "pd",
                   quantiles: list[float] | None = None, ranges: int = SCORE_RANGES) -> DataFrame:
    """Exact quantile edges per run with linear interpolation at q x (n - 1), rounded to 12 decimals,
    duplicates dropped.  Columns: runs, ``edge_index``, ``edge``.

    Order statistics come from running counts over distinct scores (in ranges
    as in ``capture_table``).  Each needed rank is first placed in its range
    and then looked up there, so no task collects a whole run.
    """
    runs = list(runs if runs is not None else RUN)
    qs = quantiles or DECILES
    per = valid.groupBy(*runs, score).agg(F.count(F.lit(1)).alias("_c"))
    per = with_score_range(per, runs, score, ranges)
    totals = per.groupBy(*runs, "_range").agg(F.sum("_c").alias("_bc"))
    before = Window.partitionBy(*runs).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*runs, "_range", "_bc", F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_off"),
                            F.sum("_bc").over(Window.partitionBy(*runs)).alias("_n"))
    inside = Window.partitionBy(*runs, "_range").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    spans = (per.join(offsets, [*runs, "_range"])
              .withColumn("_start", F.col("_off") + F.coalesce(F.sum("_c").over(inside), F.lit(0)))
              .withColumn("_end", F.col("_start") + F.col("_c") - 1)
              .select(*runs, "_range", score, "_start", "_end"))
    run_n = offsets.select(*runs, "_n").distinct()
    targets = (run_n.select(*runs, "_n", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("_q"))
               .withColumn("_pos", F.col("_q") * (F.col("_n") - 1))
               .withColumn("_lo", F.floor("_pos").cast("long"))
               .withColumn("_frac", F.col("_pos") - F.col("_lo"))
               .withColumn("_hi", F.least(F.col("_lo") + 1, F.col("_n") - 1)))
    ranks = targets.select(*runs, "_q", F.explode(F.array(
        F.struct(F.lit("lo").alias("_side"), F.col("_lo").alias("_r")),
        F.struct(F.lit("hi").alias("_side"), F.col("_hi").alias("_r")))).alias("_t")).select(
        *runs, "_q", "_t._side", "_t._r")
    placed = (ranks.join(offsets, runs)
              .where((F.col("_r") >= F.col("_off")) & (F.col("_r") < F.col("_off") + F.col("_bc")))
              .select(*runs, "_range", "_q", "_side", "_r"))
    found = (spans.join(placed, [*runs, "_range"])
             .where((F.col("_r") >= F.col("_start")) & (F.col("_r") <= F.col("_end")))
             .groupBy(*runs, "_q").agg(
                 F.max(F.when(F.col("_side") == "lo", F.col(score))).alias("_vlo"),
                 F.max(F.when(F.col("_side") == "hi", F.col(score))).alias("_vhi")))
    edges = (found.join(targets.select(*runs, "_q", "_frac"), [*runs, "_q"])
             .select(*runs, F.round(F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo")), 12)
                     .alias("edge"))
             .distinct())
    return edges.withColumn("edge_index",
                            (F.row_number().over(Window.partitionBy(*runs).orderBy("edge")) - 1).cast("int"))


def assign_buckets(valid: DataFrame, edges: DataFrame, runs: list[str] | None = None, score: str = "pd",
                   out: str = "bucket") -> DataFrame:
    """Right-closed bucket: the number of interior edges strictly below the score rounded to 12 places.

    Each run's edges are gathered into one short array and joined to the
    rows, so assignment is a projection over the rows.
    """
    runs = list(runs if runs is not None else RUN)
    w = Window.partitionBy(*runs)
    interior = (edges.withColumn("_k", F.count(F.lit(1)).over(w))
                .where((F.col("edge_index") > 0) & (F.col("edge_index") < F.col("_k") - 1))
                .groupBy(*runs).agg(F.array_sort(F.collect_list("edge")).alias("_inner")))
    rounded = F.round(F.col(score), 12)
    return (valid.join(interior, runs, "left")
            .withColumn(out, F.size(F.filter(F.coalesce(F.col("_inner"), F.array().cast("array<double>")),
                                             lambda e: e < rounded)).cast("int"))
            .drop("_inner"))


def approx_quantile_edges(valid: DataFrame, runs: list[str] | None = None, score: str = "pd",
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate decile edges per run (rank error about 1/accuracy of n); exact minimum and maximum.

    ``percentile_approx`` keeps a bounded sketch per run, merged map-side,
    so a huge run never sits in one task.
    """
    runs = list(runs if runs is not None else RUN)
    inner = DECILES[1:-1]
    agg = valid.groupBy(*runs).agg(
        F.min(score).alias("_min"), F.max(score).alias("_max"),
        F.percentile_approx(score, inner, accuracy).alias("_mid"))
    entries = [F.struct(F.lit(0.0).alias("quantile"), F.col("_min").alias("edge"))]
    entries += [F.struct(F.lit(float(q)).alias("quantile"), F.col("_mid")[i].alias("edge")) for i, q in enumerate(inner)]
    entries += [F.struct(F.lit(1.0).alias("quantile"), F.col("_max").alias("edge"))]
    return agg.select(*runs, F.explode(F.array(*entries)).alias("_e")).select(*runs, "_e.quantile", "_e.edge")


def binned_auc_ks(scored: DataFrame, runs: list[str] | None = None, score: str = "pd",
                  label: str = "observed_default_flag", bins: int = 100) -> DataFrame:
    """ROC-AUC and KS from counts in ``bins`` equal-width score bins on [0, 1].

    Scores in one bin are treated as tied, so AUC counts within-bin pairs one
    half and KS is read at bin boundaries.  Only runs x bins counts are
    ranked, so the cost does not grow with the run size beyond one
    aggregation.
    """
    runs = list(runs if runs is not None else RUN)
    b = F.least(F.floor(F.col(score) * bins).cast("int"), F.lit(bins - 1))
    per = scored.groupBy(*runs, b.alias("_bin")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("long").alias("neg"))
    down = Window.partitionBy(*runs).orderBy(F.col("_bin").desc()).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*runs)
    cum = per.select(*runs, "_bin", "pos", "neg",
                     F.sum("pos").over(down).alias("cum_pos"), F.sum("neg").over(down).alias("cum_neg"),
                     F.sum("pos").over(whole).alias("P"), F.sum("neg").over(whole).alias("N"))
    term = F.col("pos") * (F.col("N") - F.col("cum_neg") + F.col("neg") / 2.0)
    gap = F.when((F.col("P") > 0) & (F.col("N") > 0),
                 F.abs(F.col("cum_pos") / F.col("P") - F.col("cum_neg") / F.col("N")))
    agg = cum.groupBy(*runs).agg(F.first("P").alias("positives"), F.first("N").alias("negatives"),
                                 F.sum(term).alias("_area"), F.max(gap).alias("_ks"))
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return agg.select(*runs, F.lit(bins).alias("bins"), "positives", "negatives",
                      F.when(both, F.col("_area") / (F.col("positives") * F.col("negatives"))).alias("roc_auc"),
                      F.when(both, F.col("_ks")).alias("ks"))
