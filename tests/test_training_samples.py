from dataclasses import replace
from hashlib import md5

import pytest

from leadsieve.functions.expressions import project
from leadsieve.models import selection, training_set
from leadsieve.models.preprocessing import FeatureSet
from leadsieve.models.training_set import TrainingSet
from leadsieve.models.trees import Boosting, Forest
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("falls_short", [False, True])
def test_sample_selects_lowest_hashes_from_prefiltered_leads_and_is_cached(
    spark, monkeypatch, falls_short
):
    ranked_counts = []
    original_place_by_digest = training_set.place_by_digest

    def spy_place_by_digest(df, *args, **kwargs):
        ranked_counts.append(df.count())
        return original_place_by_digest(df, *args, **kwargs)

    monkeypatch.setattr(training_set, "place_by_digest", spy_place_by_digest)
    if falls_short:
        monkeypatch.setattr(training_set, "SPARE_DEVIATIONS", -4)
    leads_df = project(
        spark.range(0, 4_000, 1, 2),
        lead_id="string(id)",
        label="int(id % 4 = 0)",
        x="id",
        kind="'a'",
    )
    training = TrainingSet.of(leads_df, FeatureSet(["x"], ["kind"]))
    sample = training.at_most(100, seed=7)
    keys_by_hash = sorted(
        range(4_000), key=lambda key: md5(f"sample 7:{key}".encode()).hexdigest()
    )
    expected = [key for key in keys_by_hash if key % 4 == 0][:25] + [
        key for key in keys_by_hash if key % 4
    ][:75]
    assert collect_sorted_rows(sample.rows, "int(lead_id)") == [
        (key,) for key in sorted(expected)
    ]
    assert training.at_most(100, seed=7) is sample
    assert ranked_counts[0] < 400 and ranked_counts[1:] == [4_000] * falls_short


def test_tree_models_share_inputs_without_changing_predictions(spark, monkeypatch):
    layouts = []
    original_lay_out = TrainingSet.lay_out
    monkeypatch.setattr(
        TrainingSet,
        "lay_out",
        lambda *args: layouts.append(args[-1]) or original_lay_out(*args),
    )
    columns = {
        "label": "int(pmod(hash(id), 400) < id)",
        "x": "id",
        "kind": "string(id % 8)",
    }
    leads_df = project(spark.range(0, 400, 1, 2), lead_id="string(id)", **columns)
    training = TrainingSet.of(leads_df, FeatureSet(["x"], ["kind"]))
    classifiers = {
        "forest": Forest(trees=2, depth=2, leaf_size=10),
        "stumps": Boosting(trees=2, depth=1, leaf_size=10, trees_at_once=2),
        "sampled": Boosting(
            trees=2, depth=2, leaf_size=10, trees_at_once=2, sample=0.8
        ),
        "coarse": Forest(trees=2, depth=2, leaf_size=60),
    }
    forest, stumps, sampled, coarse = selection.fit_all(training, classifiers).values()
    assert forest.inputs is stumps.inputs is sampled.inputs and len(layouts) == 3
    assert (len(forest.inputs.indicators), len(coarse.inputs.indicators)) == (8, 0)
    standalone_model = classifiers["sampled"].fit(replace(training))
    assert collect_sorted_rows(sampled.predict(leads_df)) == collect_sorted_rows(
        standalone_model.predict(leads_df)
    )
