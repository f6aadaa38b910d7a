"""The backtest against exact fits, one patch after another."""

import numpy as np
import pytest

from draftlake.plans.backtest import backtest_by_patch, backtest_by_patch_job
from draftlake.plans.games import GAMES_SQL
from tests.test_cases import game, players_of


def test_a_patch_needs_both_results_before_it(spark):
    # Made up: 15.9 has wins only, 15.10 brings a loss without participants.
    m = game(spark, "A", "15.9.1", 1, seq=1).union(game(spark, "B", "15.10.1", 0, seq=2)).union(game(spark, "C", "15.11.1", 1, seq=3))
    rows = backtest_by_patch(m, players_of(spark, "A").union(players_of(spark, "C", base_id=20))).collect()
    assert [(r.patch, r.train_rows, r.test_rows) for r in rows] == [("15.11", 2, 1)]
    assert rows[0].baseline_log_loss == pytest.approx(np.log(2)) and rows[0].test_log_loss < np.log(2)
    assert backtest_by_patch(m.limit(0), players_of(spark)).count() == 0
