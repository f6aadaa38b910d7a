"""How well a draft model trained on past patches predicts the next one.

For every patch a ridge logistic regression on pick vectors is fitted to the games of all
earlier patches. All patches are fitted side by side: in each round the tasks add up every
patch's gradient and second derivatives over their own games, and one Newton step per patch
follows. The step from zero lands near the optimum, since picks say little about results, so
a few rounds over the games are enough however many patches there are.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlake.functions import patch_sort_key
from draftlake.operators.checkpoints import materialize
from draftlake.plans.draft import PICK_COLUMNS, champion_vocabulary, label_of
from draftlake.plans.games import drafted_games, games
from draftlake.sources.raw import RawTables

#: Weight of the squared weights' norm beside the mean log loss.
RIDGE = 0.005
#: Newton steps stop when no weight moves by more; they double their digits each round.
SETTLED, MOST_ROUNDS = 1e-4, 30
#: Games turned into vectors at a time.
BLOCK_GAMES = 4096
#: A round's sums (patches x champions x champions) are one array; a table that needs a larger one is refused.
MOST_BYTES = 1 << 30


def pick_matrix(picks: np.ndarray, champions: np.ndarray) -> np.ndarray:
    """+1 for champions that only team 100 picked, -1 for those only team 200 did, and a constant 1."""
    sides = []
    for side in (picks[:, :5], picks[:, 5:]):
        flags = np.zeros((len(picks), len(champions) + 1))
        row, slot = np.nonzero(side >= 0)
        flags[row, np.searchsorted(champions, side[row, slot])] = 1.0
        sides.append(flags)
    x = sides[0] - sides[1]
    x[:, -1] = 1.0
    return x


def _blocks(rows, champions: np.ndarray):
    """(pick matrix, labels, patch numbers) of a task's games, a block at a time."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BLOCK_GAMES:
            yield _arrays(held, champions)
            held = []
    if held:
        yield _arrays(held, champions)


def _arrays(rows: list, champions: np.ndarray):
    picks, labels, patches = zip(*rows)
    return pick_matrix(np.array(picks), champions), np.array(labels, float), np.array(patches)


def newton_sums(rows, champions: np.ndarray, weights: np.ndarray):
    """Per patch, the sums over earlier patches' games of one task: gradient and, below it,
    second derivatives of the log loss."""
    n, d = weights.shape
    sums = np.zeros((n, d + 1, d))
    for x, labels, patches in _blocks(rows, champions):
        for patch in range(patches.min() + 1, n):
            past = x[patches < patch]
            p = 1 / (1 + np.exp(-past @ weights[patch]))
            sums[patch, 0] += (p - labels[patches < patch]) @ past
            sums[patch, 1:] += (past * (p * (1 - p))[:, None]).T @ past
    yield sums


def loss_sums(rows, champions: np.ndarray, weights: np.ndarray):
    """Per patch, the summed log loss of its own games."""
    sums = np.zeros(len(weights))
    for x, labels, patches in _blocks(rows, champions):
        margin = np.einsum("ij,ij->i", x, weights[patches]) * (2 * labels - 1)
        np.add.at(sums, patches, np.logaddexp(0, -margin))
    yield sums


def fit_before_each_patch(rows, champions: np.ndarray, past: np.ndarray) -> np.ndarray:
    """The weights of the model before each patch; ``past`` is its number of earlier games."""
    d = len(champions) + 1
    weights, penalty = np.zeros((len(past), d)), np.r_[np.full(d - 1, 2 * RIDGE), 0.0]
    fitted = np.flatnonzero(past > 0)
    for _ in range(MOST_ROUNDS):
        # Partial sums meet in a tree of tasks, so the driver receives few of them.
        sums = rows.mapPartitions(partial(newton_sums, champions=champions, weights=weights)).treeReduce(np.add)
        largest = 0.0
        for patch in fitted:
            gradient = sums[patch, 0] / past[patch] + penalty * weights[patch]
            step = np.linalg.solve(sums[patch, 1:] / past[patch] + np.diag(penalty), gradient)
            weights[patch] -= step
            largest = max(largest, np.abs(step).max())
        if largest < SETTLED:
            break
    return weights


def backtest_by_patch(matches: DataFrame, player_stats: DataFrame) -> DataFrame:
    """Per patch whose earlier labelled games include both results: the games fitted on and
    scored, the log loss of always predicting the past share of wins, and the model's."""
    spark = matches.sparkSession
    g = games(matches).where(F.col("labelled") & F.col("patch").isNotNull())
    champions = np.array(champion_vocabulary(player_stats, g), np.int64)
    drafted = drafted_games(player_stats, g, ["patch", "team_100_win"], how="left").select(
        "patch", F.array(*[F.coalesce(c, F.lit(-1)) for c in PICK_COLUMNS]).alias("picks"), label_of().alias("label"))
    drafted = materialize(drafted, "drafts")
    # One row per patch, a few dozen a year.
    counts = (drafted.groupBy("patch").agg(F.count("*").alias("games"), F.sum("label").alias("wins"))
              .orderBy(patch_sort_key("patch")).collect())
    schema = ("patch string, train_rows bigint, test_rows bigint, baseline_log_loss double, test_log_loss double")
    total, won = (np.cumsum([0, *(r[c] for r in counts)]) for c in ("games", "wins"))
    past, past_wins = total[:-1], won[:-1]
    usable = [i for i in range(len(counts)) if 0 < past_wins[i] < past[i]]
    if not usable:
        return spark.createDataFrame([], schema)
    if len(counts) * (len(champions) + 2) ** 2 * 8 > MOST_BYTES:
        raise ValueError(f"{len(counts)} patches and {len(champions)} champions are too many to fit side by side")
    number = F.create_map(*[F.lit(x) for i, r in enumerate(counts) for x in (r["patch"], i)])
    rows = drafted.select("picks", "label", number[F.col("patch")].alias("number")).rdd.map(tuple)
    trained = np.where(np.isin(np.arange(len(counts)), usable), past, 0)
    weights = fit_before_each_patch(rows, champions, trained)
    losses = rows.mapPartitions(partial(loss_sums, champions=champions, weights=weights)).treeReduce(np.add)
    out = []
    for i in usable:
        share, n, wins = past_wins[i] / past[i], counts[i]["games"], counts[i]["wins"]
        baseline = -(wins * np.log(share) + (n - wins) * np.log(1 - share)) / n
        out.append((counts[i]["patch"], int(past[i]), n, float(baseline), float(losses[i] / n)))
    return spark.createDataFrame(out, schema)


def backtest_by_patch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return backtest_by_patch(t.matches, t.player_stats)
