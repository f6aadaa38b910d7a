"""Win-prediction models from the draft: fit, score, evaluate, compare and promote.

Features are the pick vectors of ``encode_drafts`` (+1 team 100, -1 team 200), one
column per champion, so the vector width is the champion vocabulary, not the
data size. Fitting is MLlib's distributed L-BFGS; metrics are aggregates, and AUC
comes from MLlib's evaluator without down-sampling, so ties count one half.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlake.plans.draft import (
    DRAFT_FEATURES_SQL,
    champion_rates,
    champion_vocabulary,
    draft_features,
    label_of,
    pick_vectors,
)
from draftlake.plans.games import drafted_games, games, participants
from draftlake.plans.matches import HOLDOUT_CUTOFF_MS
from draftlake.session import checkpoint_root, work_path
from draftlake.sources.raw import RawTables

EPS = 1e-15
METRICS_SCHEMA = "rows bigint, log_loss double, accuracy double, auc double"
RUNS_SCHEMA = ("run_at timestamp_ntz, model string, train_rows bigint, test_rows bigint, "
               "log_loss double, accuracy double, auc double, promoted boolean, path string")


def _p_col(p):
    return F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))


def log_loss_col(p: str = "p", label: str = "label"):
    q = _p_col(F.col(p))
    return F.when(F.col(label) == 1, -F.log(q)).otherwise(-F.log(F.lit(1.0) - q))


def binary_metrics(scored: DataFrame, p: str = "p", label: str = "label") -> dict:
    """Rows, mean log loss, accuracy (p >= 0.5 predicts 1) and AUC of scored rows."""
    agg = scored.agg(F.count("*").alias("rows"), F.avg(log_loss_col(p, label)).alias("log_loss"),
                     F.avg(((F.col(p) >= 0.5) == (F.col(label) == 1)).cast("double")).alias("accuracy"),
                     F.countDistinct(label).alias("classes")).first()
    auc = None
    if agg["rows"] and agg["classes"] == 2:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=p, labelCol=label,
                                                  metricName="areaUnderROC", numBins=0)
        auc = evaluator.evaluate(scored.select(F.col(p).cast("double"), F.col(label).cast("double")))
    return {"rows": agg["rows"], "log_loss": agg["log_loss"], "accuracy": agg["accuracy"], "auc": auc}


def metrics_frame(spark: SparkSession, m: dict) -> DataFrame:
    return spark.createDataFrame([(m["rows"], m["log_loss"], m["accuracy"], m["auc"])], METRICS_SCHEMA)


def draft_vectors(matches: DataFrame, player_stats: DataFrame, counted: bool = False) -> tuple[DataFrame, list[int]]:
    """(every labelled game with its pick vector, the champions in vector order). A game without
    participants has a vector of zeros."""
    g = games(matches).where(F.col("labelled"))
    vocabulary = champion_vocabulary(player_stats, g)
    drafted = drafted_games(player_stats, g, ["game_creation", "team_100_win"], how="left")
    vectors = pick_vectors(drafted, vocabulary, counted).withColumn("label", label_of())
    return vectors.select("match_id", "game_creation", "label", F.col("label").cast("double").alias("label_d"),
                          array_to_vector("features").alias("vector")), vocabulary


def time_split(vectors: DataFrame, cutoff_ms: int = HOLDOUT_CUTOFF_MS):
    known = vectors.where(F.col("label").isNotNull() & F.col("game_creation").isNotNull())
    return (known.where(F.col("game_creation") < cutoff_ms), known.where(F.col("game_creation") >= cutoff_ms))


def draft_logistic_regression(reg: float = 0.01) -> LogisticRegression:
    """Mean log loss + reg / 2 * |w|^2 on raw (unstandardised) pick vectors, with intercept."""
    return LogisticRegression(featuresCol="vector", labelCol="label_d", regParam=reg, elasticNetParam=0.0,
                              standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12)


def probability_of_win(model, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("p", vector_to_array("probability")[1])


def _record_run(spark: SparkSession, runs_path: str, model: str, train_rows, test_rows, m: dict,
                promoted: bool | None, path: str | None) -> None:
    row = (dt.datetime.now(dt.UTC).replace(tzinfo=None), model, train_rows, test_rows, m["log_loss"],
           m["accuracy"], m["auc"], promoted, path)
    spark.createDataFrame([row], RUNS_SCHEMA).write.mode("append").parquet(runs_path)


def train_win_model(matches: DataFrame, player_stats: DataFrame, model_dir: str,
                    cutoff_ms: int = HOLDOUT_CUTOFF_MS) -> DataFrame:
    """Fit the draft model on games before the cutoff and report its holdout quality
    beside a constant predictor (the train share of team 100 wins)."""
    spark = matches.sparkSession
    vectors, _ = draft_vectors(matches, player_stats)
    # L-BFGS makes one pass per iteration: keep the encoded games in memory meanwhile.
    vectors = vectors.cache()
    train, test = time_split(vectors, cutoff_ms)
    share = train.agg(F.avg("label_d")).first()[0]
    if share is None:
        raise ValueError("no labelled games before the cutoff to train on")
    model = draft_logistic_regression().fit(train)
    model.write().overwrite().save(f"{model_dir}/draft_lr")
    m = binary_metrics(probability_of_win(model, test))
    baseline = test.withColumn("p", F.lit(share)).agg(F.avg(log_loss_col("p"))).first()[0]
    train_rows = train.count()
    _record_run(spark, f"{model_dir}/runs", "draft_lr", train_rows, m["rows"], m, None, f"{model_dir}/draft_lr")
    vectors.unpersist()
    return spark.createDataFrame(
        [(train_rows, m["rows"], baseline, m["log_loss"], m["accuracy"], m["auc"])],
        "train_rows bigint, test_rows bigint, baseline_log_loss double, test_log_loss double, "
        "test_accuracy double, test_auc double")


def score_drafts(matches: DataFrame, player_stats: DataFrame, cutoff_ms: int = HOLDOUT_CUTOFF_MS) -> DataFrame:
    """Team 100 win probability of each held-out draft from the model fitted before the cutoff."""
    vectors, _ = draft_vectors(matches, player_stats)
    train, test = time_split(vectors, cutoff_ms)
    fitting = train.select("vector", "label_d").cache()
    model = draft_logistic_regression().fit(fitting)
    fitting.unpersist()
    return probability_of_win(model, test).select("match_id", F.col("p").alias("probability"), "label")


def strength_scores(matches: DataFrame, player_stats: DataFrame) -> DataFrame:
    """The fixed draft scorer: p = strength_100 / (strength_100 + strength_200)."""
    f = draft_features(matches, player_stats)
    created = games(matches).select("match_id", "game_creation")
    return (f.join(created, "match_id")
            .withColumn("p", F.col("strength_100") / (F.col("strength_100") + F.col("strength_200"))))


def evaluate_model(matches: DataFrame, player_stats: DataFrame, cutoff_ms: int = HOLDOUT_CUTOFF_MS) -> DataFrame:
    scored = strength_scores(matches, player_stats).where(
        F.col("p").isNotNull() & (F.col("game_creation") >= cutoff_ms))
    return metrics_frame(matches.sparkSession, binary_metrics(scored))


def promote_if_better(matches: DataFrame, player_stats: DataFrame, model_dir: str,
                      cutoff_ms: int = HOLDOUT_CUTOFF_MS) -> DataFrame:
    """Compare the current model (the train share of team 100 wins) with the candidate
    (earlier-patch strengths, the current value where a strength is missing) on the
    same holdout; the candidate replaces the current one only if strictly better, and never
    without a holdout.

    A promoted model is saved in a folder of its own as the champions' rates and the share,
    which ``score_with_promoted`` applies to new drafts. The run table names the folder, so
    its latest promoted run is the current model."""
    spark = matches.sparkSession
    g = games(matches).where(F.col("labelled") & F.col("game_creation").isNotNull())
    share = g.where(F.col("game_creation") < cutoff_ms).agg(F.avg(F.col("team_100_win").cast("double"))).first()[0]
    holdout = g.where(F.col("game_creation") >= cutoff_ms).select(
        "match_id", F.col("team_100_win").cast("int").alias("label"))
    strengths = strength_scores(matches, player_stats).select("match_id", F.col("p").alias("candidate"))
    scored = (holdout.join(strengths, "match_id", "left")
              .withColumn("current", F.lit(share))
              .withColumn("candidate", F.coalesce("candidate", "current")))
    losses = scored.agg(F.avg(log_loss_col("current")).alias("c"), F.avg(log_loss_col("candidate")).alias("k"),
                        F.count("*").alias("n")).first()
    # Without a game to compare on, or without one before the cutoff, both losses are null.
    promoted = losses["k"] is not None and losses["c"] is not None and losses["k"] < losses["c"]
    path = f"{model_dir}/strength-{uuid.uuid4().hex[:12]}" if promoted else None
    if promoted:
        champion_rates(matches, player_stats).withColumn("share", F.lit(share)).write.parquet(path)
    for name, loss, won, saved in (("current", losses["c"], not promoted, None),
                                   ("candidate", losses["k"], promoted, path)):
        _record_run(spark, f"{model_dir}/runs", name, None, losses["n"],
                    {"log_loss": loss, "accuracy": None, "auc": None}, won, saved)
    return spark.createDataFrame([(losses["c"], losses["k"], promoted)],
                                 "current_log_loss double, candidate_log_loss double, promoted boolean")


def score_with_promoted(picks: DataFrame, model_dir: str) -> DataFrame:
    """Team 100 win probability of new drafts (match_id, team_id, champion_id) by the model
    promoted last: the sides' mean champion rates against each other, or the saved share of
    wins where a side has no known champion."""
    spark = picks.sparkSession
    saved = (spark.read.parquet(f"{model_dir}/runs").where("promoted AND path IS NOT NULL")
             .orderBy(F.col("run_at").desc()).first())
    if saved is None:
        raise ValueError(f"no promoted model in {model_dir}")
    rates = spark.read.parquet(saved["path"])
    share = rates.agg(F.max("share")).first()[0]
    side = [F.avg(F.when(F.col("team_id") == t, F.col("rate"))) for t in (100, 200)]
    return (picks.join(rates, "champion_id", "left").groupBy("match_id")
            .agg(F.coalesce(side[0] / (side[0] + side[1]), F.lit(share)).alias("probability")))


def compare_models(matches: DataFrame, player_stats: DataFrame, model_dir: str,
                   cutoff_ms: int = HOLDOUT_CUTOFF_MS) -> DataFrame:
    """Fit several classifier kinds on the same pick vectors; rank by holdout log loss."""
    spark = matches.sparkSession
    vectors, _ = draft_vectors(matches, player_stats)
    vectors = vectors.cache()
    train, test = time_split(vectors, cutoff_ms)
    kinds = {
        "logistic_regression": draft_logistic_regression(),
        "random_forest": RandomForestClassifier(featuresCol="vector", labelCol="label_d", numTrees=50,
                                                maxDepth=6, seed=7),
        "gradient_boosted_trees": GBTClassifier(featuresCol="vector", labelCol="label_d", maxIter=20,
                                                maxDepth=4, seed=7),
    }
    rows = []
    train_rows = train.count()
    for name, estimator in kinds.items():
        model = estimator.fit(train)
        model.write().overwrite().save(f"{model_dir}/{name}")
        m = binary_metrics(probability_of_win(model, test))
        _record_run(spark, f"{model_dir}/runs", name, train_rows, m["rows"], m, None, f"{model_dir}/{name}")
        rows.append((name, train_rows, m["rows"], m["log_loss"], m["accuracy"], m["auc"]))
    vectors.unpersist()
    rows.sort(key=lambda r: (math.inf if r[3] is None else r[3]))
    ranked = [(*r, i + 1) for i, r in enumerate(rows)]
    return spark.createDataFrame(ranked, "model string, train_rows bigint, test_rows bigint, log_loss double, "
                                         "accuracy double, auc double, rank int")


def champion_strength_ratings(matches: DataFrame, player_stats: DataFrame) -> DataFrame:
    """One rating per champion: the team rating difference explains outcomes through a
    logistic link; ridge penalty 0.5 * sum of squared ratings on the summed log loss."""
    spark = matches.sparkSession
    vectors, vocabulary = draft_vectors(matches, player_stats, counted=True)
    vectors = vectors.select("vector", "label_d").cache()
    n = vectors.count()
    if not vocabulary:
        vectors.unpersist()
        return spark.createDataFrame([], "champion_id int, games bigint, rating double")
    # Summed loss + 0.5 |r|^2 equals n * (mean loss + (1 / n) / 2 * |r|^2).
    lr = LogisticRegression(featuresCol="vector", labelCol="label_d", regParam=1.0 / n, elasticNetParam=0.0,
                            standardization=False, fitIntercept=False, maxIter=2000, tol=1e-12)
    model = lr.fit(vectors)
    vectors.unpersist()
    ratings = spark.createDataFrame(list(zip(vocabulary, map(float, model.coefficients.toArray()))),
                                    "champion_id int, rating double")
    games_per = (participants(player_stats, games(matches).where(F.col("labelled")))
                 .groupBy("champion_id").agg(F.count("*").alias("games")))
    return games_per.join(ratings, "champion_id").select("champion_id", "games", "rating")


# ---- jobs --------------------------------------------------------------------------------

def _t(spark, source_dir):
    return RawTables(spark, source_dir)


def train_win_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return train_win_model(t.matches, t.player_stats, work_path(spark, "models"))


def score_drafts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return score_drafts(t.matches, t.player_stats)


def evaluate_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return evaluate_model(t.matches, t.player_stats)


def promote_if_better_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    # One folder for all runs, so that its run table grows and the promoted model is found again.
    return promote_if_better(t.matches, t.player_stats, f"{checkpoint_root(spark)}/draftlake/promoted")


def compare_models_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return compare_models(t.matches, t.player_stats, work_path(spark, "models"))


def champion_strength_ratings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return champion_strength_ratings(t.matches, t.player_stats)


# ---- reference SQL (DuckDB) ---------------------------------------------------------------


_SCORED_SQL = ("WITH features AS (" + DRAFT_FEATURES_SQL.strip() + "),\n"
               "created AS (SELECT match_id, min(game_creation) FILTER (WHERE rn = 1) AS game_creation FROM "
               "(SELECT match_id, game_creation, row_number() OVER (PARTITION BY match_id ORDER BY row_seq) AS rn "
               "FROM matches) GROUP BY 1),\n"
               "scored AS (SELECT f.match_id, f.label, f.strength_100 / (f.strength_100 + f.strength_200) AS p, "
               "c.game_creation FROM features f JOIN created c USING (match_id))")

EVALUATE_MODEL_SQL = _SCORED_SQL + """,
held AS (SELECT * FROM scored WHERE p IS NOT NULL AND game_creation >= 1765324800000)
SELECT count(*) AS rows,
  avg(CASE WHEN label = 1 THEN -ln(p) ELSE -ln(1 - p) END) AS log_loss,
  avg(CASE WHEN (p >= 0.5) = (label = 1) THEN 1.0 ELSE 0.0 END) AS accuracy,
  (SELECT avg(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END)
   FROM held a JOIN held b ON a.label = 1 AND b.label = 0) AS auc
FROM held
"""

PROMOTE_IF_BETTER_SQL = _SCORED_SQL + """,
g AS (SELECT match_id, team_100_win, game_creation FROM
      (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY row_seq) AS rn FROM matches)
      WHERE rn = 1 AND team_100_win IN (0, 1) AND game_creation IS NOT NULL),
share AS (SELECT avg(team_100_win) AS s FROM g WHERE game_creation < 1765324800000),
held AS (SELECT g.team_100_win AS label, (SELECT s FROM share) AS cur,
           coalesce(sc.p, (SELECT s FROM share)) AS cand
         FROM g LEFT JOIN scored sc USING (match_id) WHERE g.game_creation >= 1765324800000),
losses AS (SELECT avg(CASE WHEN label = 1 THEN -ln(cur) ELSE -ln(1 - cur) END) AS c,
                  avg(CASE WHEN label = 1 THEN -ln(cand) ELSE -ln(1 - cand) END) AS k FROM held)
SELECT c AS current_log_loss, k AS candidate_log_loss, k < c AS promoted FROM losses
"""
