"""Test models for label leakage and save/load round trips."""

import numpy as np
import pytest

from placewise.jobs.learning import learn_city_matcher, learn_match_confidence
from placewise.learning.vectors import PcaModel
from tests import odd_tables
from tests.helpers import table


@pytest.mark.parametrize("job", [learn_city_matcher, learn_match_confidence])
def test_held_out_reviews_do_not_leak_into_training(spark, odd, tmp_path, job):
    mislabelled_reviews = [
        (*review[:3], "Ipira", "Fábricas") if review[1] % 5 == 0 else review
        for review in odd_tables.get_table_rows("match_reviews")
    ]
    folders = odd.folder, odd_tables.write_tables(
        tmp_path, match_reviews=mislabelled_reviews
    )
    expected, actual = (
        [row[-1] for row in sorted(job(spark, f).collect())] for f in folders
    )
    assert actual == pytest.approx(expected)


def test_saved_pca_model_transforms_new_vectors(spark, tmp_path):
    collinear_rows = [([step, 2.0 * step, 5.0],) for step in (-1.0, 0.0, 1.0)]
    model = PcaModel.fit(table(spark, collinear_rows, "vector array<double>"), 3, 1)
    model.save(spark, f"{tmp_path}/m")
    test_df = table(spark, [([3.0, 6.0, 7.0],)], "vector array<double>")
    row = PcaModel.load(spark, f"{tmp_path}/m").apply(test_df).first()
    assert (abs(row.reduced[0]), row.residual) == pytest.approx((np.sqrt(45), 4))
