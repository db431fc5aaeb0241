import json

import pyarrow.parquet as pq
import pytest

from helprank.cli import build_parser, main
from helprank.plans import archive, sql
from tests.compare import assert_matches_sql, run_sql
from tests.test_ranking import assert_same_pages, first_pages


@pytest.mark.parametrize(
    "job", ["hourly-extract", "hourly-retrain", "recommend-new-users"]
)
def test_storage_and_serving_jobs_require_root_argument(job, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([job, "--source-dir", "tables"])
    assert "required: --root" in capsys.readouterr().err


def test_deploy_and_serve(spark, small, root, tmp_path, capsys):
    with pytest.raises(SystemExit, match="no model is published"):
        main(["model-version", "--root", root])
    main(
        [
            "deploy-model",
            "--source-dir",
            small,
            "--root",
            root,
            "--run-time",
            "2024-06-01",
        ]
    )
    main(["model-version", "--root", root])
    assert capsys.readouterr().out.split() == ["31052024_231208"] * 2

    main(
        [
            "recommend-stored-users",
            "--source-dir",
            small,
            "--root",
            root,
            "--output",
            str(tmp_path / "answers"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "answers")), "recommend_stored_users", small
    )


def test_page_commands_print_requested_page(spark, small, root, capsys):
    def run_page_command(*args) -> list[str]:
        main([*map(str, args), "--root", root])
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    main(
        [
            "deploy-model",
            "--source-dir",
            small,
            "--root",
            root,
            "--run-time",
            "2024-06-01",
        ]
    )
    rankings_pdf = (
        run_sql(sql.load_statement("user_rankings"), small)
        .to_pandas()
        .sort_values("position")
    )
    user_id = rankings_pdf.user_id.value_counts().idxmax()
    ranking = (
        rankings_pdf[rankings_pdf.user_id == user_id]
        .help_request_id.astype(str)
        .tolist()
    )
    assert (
        run_page_command("user-page", "--user-id", user_id, "--start", 2, "--end", -3)
        == ranking[2:-3]
        != []
    )
    assert run_page_command("user-page", "--user-id", -77) == ["-1"]

    visitor_pages_pdf = run_sql(
        sql.load_statement("cold_start_pages"), small
    ).to_pandas()
    page = list(
        visitor_pages_pdf.query(
            "age == 45 and gender == 'Male' and user_district == 'Eastern'"
        ).page.item()
    )
    assert (
        run_page_command(
            "visitor-page", "--age", 45, "--gender", "Male", "--district", "Eastern"
        )
        == page
        != []
    )


def test_taken_requests_are_removed_from_live_pages(spark, small, root, tmp_path):
    rankings_pdf = run_sql(sql.load_statement("user_rankings"), small).to_pandas()
    is_taken = rankings_pdf.help_request_id % 3 == 0
    rankings_pdf[is_taken].to_parquet(tmp_path / "taken")
    main(
        [
            "deploy-model",
            "--source-dir",
            small,
            "--root",
            root,
            "--run-time",
            "2024-06-01",
        ]
    )
    main(
        [
            "remove-taken",
            "--root",
            root,
            "--taken",
            str(tmp_path / "taken"),
            "--output",
            str(tmp_path / "pages"),
        ]
    )
    assert_same_pages(
        spark.read.parquet(str(tmp_path / "pages")),
        first_pages(rankings_pdf[~is_taken]),
    )


def test_archived_files_are_landed_byte_for_byte(spark, small, tmp_path):
    files_pdf = pq.read_table(f"{small}/request_archive.parquet").to_pandas()
    for path, text in zip(files_pdf.file_path, files_pdf.csv_text):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(text.encode())
    output_path = str(tmp_path / "request_archive.parquet")
    main(
        [
            "land-archive",
            "--folder",
            str(tmp_path / "help-requests"),
            "--output",
            output_path,
        ]
    )
    assert sorted(spark.read.parquet(output_path).toPandas().csv_text) == sorted(
        files_pdf.csv_text
    )
    assert_matches_sql(
        archive.snapshot_catalog(spark, str(tmp_path)), "snapshot_catalog", small
    )
