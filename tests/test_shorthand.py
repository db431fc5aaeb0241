from helprank.operators import labels
from helprank.plans.datasets import Datasets
from helprank.session import pin, session_settings
from tests.compare import assert_same_rows
from tests.traffic import measure_shuffle_bytes


def test_training_set_preserves_dictionary_encoded_and_unencoded_strings(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(labels, "_FEWEST_USERS_TO_SHORTEN", 0)
    monkeypatch.setattr("helprank.operators.joins._MOST_SIGNS", 5)
    datasets = Datasets(spark, awkward)
    training_df = labels.training_set_from_snapshots(
        datasets.ratings, datasets.user_profiles, datasets.request_profiles
    )
    assert_same_rows(training_df, datasets.training_set)


def test_dictionary_encoding_frequent_user_strings_reduces_shuffle_bytes(
    spark, awkward
):
    string_exprs = (
        f"sha2(string(id % 1000 + {salt}), 256) AS {name}"
        for salt, name in enumerate(("district", "gender"))
    )
    users = spark.range(50_000).selectExpr(
        "id", "id % 80 AS age", *string_exprs, "'' AS user_interest"
    )
    ratings = spark.range(200_000).selectExpr(
        "id % 50000 AS user_id", "id AS help_request_id", "3 AS action_rate"
    )
    requests = pin(Datasets(spark, awkward).request_profiles)

    def measure_join_shuffle(join_fn) -> int:
        return measure_shuffle_bytes(
            spark,
            lambda: join_fn(ratings, users, requests).write.save(
                format="noop", mode="append"
            ),
        )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert measure_join_shuffle(
            labels.training_set_from_snapshots
        ) < 0.7 * measure_join_shuffle(labels.training_set)
