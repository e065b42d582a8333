"""Physical-plan properties the jobs rely on at scale (read from explain output)."""

from basketflow.operators import neighbors as nbr
from basketflow.operators import weights as wt
from basketflow.operators.interactions import clean_interactions
from basketflow.plans.context import matrix_context


def _plan(df, capsys, mode="formatted"):
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


def test_top_k_is_limited_before_its_shuffle_and_pairs_are_partially_summed(spark, sf001, capsys):
    ctx = matrix_context(spark, sf001)
    plan = _plan(nbr.neighbors(wt.cosine_product_norms(ctx.positive), block=5_000), capsys, mode="simple")
    partial = plan.index("WindowGroupLimit")
    assert "Partial" in plan[partial:]
    summed = plan.index("MapInPandas similar")  # each pair has its whole sum here, before any shuffle of pairs
    assert plan.index("Partial") < summed
    assert "neighbor_id" not in plan[summed:].split("\n", 1)[1] and "Join" not in plan
