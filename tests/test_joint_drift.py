"""Changes in how features go together, on rows whose dependence is known."""

import numpy as np
import pandas as pd

from riskqa import specs
from riskqa.operators.joint_drift import SHAPES, block_shapes, detect_joint_drift

ONE, TWO, THREE = specs.FEATURES[:3]


def sides(change, n=2_000, seed=1):
    rng = np.random.default_rng(seed)
    frame = pd.DataFrame(rng.normal(size=(2 * n, 6)).round(1), columns=list(specs.FEATURES))
    frame = frame.assign(record_id=range(2 * n), side=np.repeat(["baseline", "current"], n))
    current = frame.side == "current"
    change(frame, current, rng)
    return frame


def test_only_pairs_with_another_dependence_drift(spark):
    def change(frame, current, rng):
        frame.loc[current, TWO] = (0.5 * frame[ONE] + 0.75**0.5 * frame[TWO])[current]
        frame.loc[current, THREE] = (frame[THREE] * frame[specs.FEATURES[3]].abs())[current]

    frame = sides(change)
    found = {(r.feature_a, r.feature_b): r for r in detect_joint_drift(spark.createDataFrame(frame)).collect()}
    assert len(found) == 15 and {k for k, r in found.items() if r.drifted} == {(ONE, TWO), (THREE, specs.FEATURES[3])}
    for (a, b), r in found.items():
        for side, rows, correlation in (("baseline", r.baseline_rows, r.baseline_correlation), ("current", r.current_rows, r.current_correlation)):
            own = frame[frame.side == side]
            assert rows == len(own) and abs(own[a].rank().corr(own[b].rank()) - correlation) < 1e-9


def test_growing_functions_of_one_feature_change_nothing(spark):
    frame = sides(lambda *_: None, n=500)
    frame.loc[::7, TWO] = np.nan
    turned = frame.copy()
    turned.loc[turned.side == "current", ONE] = np.exp(turned[ONE]) * 40 + 3
    own, other = (sorted(map(tuple, detect_joint_drift(spark.createDataFrame(f)).collect())) for f in (frame, turned))
    assert own == other and not any(r[-1] for r in own)


def test_a_side_without_rows_never_drifts(spark):
    frame = sides(lambda *_: None, n=50)
    table = spark.createDataFrame(frame)
    for part in (table.filter("side = 'current'"), table.limit(0)):
        found = detect_joint_drift(part).collect()
        assert len(found) == 15 and all(r.p_value == 1 and not r.drifted and r.baseline_rows == 0 and r.baseline_correlation is None for r in found)


def test_blocks_ranked_together_equal_blocks_ranked_alone():
    frame = sides(lambda *_: None, n=300).assign(side="baseline")
    frame["block"] = frame.record_id % 7 * 3
    frame.loc[::5, TWO] = np.nan
    frame.loc[frame.block == 6, THREE] = np.nan
    found = block_shapes(frame.sample(frac=1, random_state=1), "record_id").groupby(["feature_a", "feature_b"])["shapes"].apply(list)
    assert len(found) == 15
    for (a, b), means in found.items():
        plain = []
        for _, own in frame.dropna(subset=[a, b]).groupby("block"):
            ranks = own[[a, b]].rank() - 0.5
            one, two = (np.sqrt(2) * np.cos(np.pi * np.outer(ranks[f] / len(own), SHAPES)) for f in (a, b))
            plain.append((one.T @ two / len(own)).ravel())
        assert np.allclose(np.stack(means), plain, atol=1e-12)
