from helprank.operators.release_log import ReleaseNames
from helprank.plans.datasets import Datasets
from helprank.plans.live_pages import LivePages
from tests.faults import inject_failure


def test_add_posted_merges_new_candidates_into_page_only_once(
    spark, awkward, warehouse, model, monkeypatch, capsys
):
    datasets = Datasets(spark, awkward)
    warehouse.models.save("model", model)
    warehouse.users.write("users", datasets.user_profiles)
    warehouse.requests.write("requests", datasets.request_profiles.filter("id % 2 = 0"))
    page_table = LivePages(
        warehouse.publish(ReleaseNames("model", "users", "requests"))
    )
    page_table.load()
    store_calls = inject_failure(monkeypatch, page_table, "_store", on_calls=[])
    page_table.add_posted(datasets.request_profiles)
    store_calls[0][0].explain("formatted")
    assert capsys.readouterr().out.count("sort_array(transform(") == 1
