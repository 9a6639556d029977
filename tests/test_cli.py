"""Test the CLI end to end, from loading CSV files with custom columns to running SQL on the stored tables."""

import pytest

from reviewmart.cli import COMMANDS, main
from reviewmart.schemas import CATALOG_FIELDS, REVIEW_FIELDS
from reviewmart.sources.store import TableStore
from tests.comparing import assert_matches_reference_sql, collect_sorted_rows
from tests.rows import make_csv_records, make_game, review, write_csv

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize("option", ["--review-header={}", "--like-first-file"])
def test_load_csv_handles_index_and_extra_columns(spark, tmp_path, capsys, option):
    columns = [
        "",
        "App Name",
        "review",
        *(name for name in REVIEW_FIELDS if name != "review_text"),
    ]
    rows = [
        review(0) | {"": index, "App Name": "Alpha", "review": text}
        for index, text in enumerate(["a", "a", ""])
    ]
    write_csv(
        tmp_path / "reviews.csv",
        [*make_csv_records(columns, rows), "cut short for the test"],
    )
    write_csv(
        tmp_path / "games.csv", make_csv_records(list(CATALOG_FIELDS), [make_game(0)])
    )
    warehouse_dir = f"{tmp_path}/warehouse"
    input_args = [
        f"--reviews={tmp_path}/reviews.csv",
        f"--catalog={tmp_path}/games.csv",
    ]

    main(
        [
            "load-csv",
            *input_args,
            f"--warehouse={warehouse_dir}",
            option.format(",".join(columns)),
        ]
    )

    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|fact_review|2|" in stdout and "|reviews|field_count|NULL|1|" in stdout
    staged_df = TableStore(spark, f"{warehouse_dir}/staging").read("reviews")
    assert collect_sorted_rows(staged_df.filter("set_aside"), "reason") == [
        ("field_count",)
    ]
    main(["sql", f"--store={warehouse_dir}", "--statement=SELECT name FROM dim_game"])
    assert "Alpha" in capsys.readouterr().out


def test_query_command_writes_result_as_parquet(spark, awkward_data, tmp_path):
    main(
        [
            "query",
            "--name=reviews_per_year",
            f"--data={awkward_data}",
            f"--output={tmp_path}/result",
        ]
    )
    assert_matches_reference_sql(
        spark.read.parquet(f"{tmp_path}/result"), awkward_data, "reviews_per_year"
    )


@pytest.mark.parametrize(
    "command", [command.__name__.replace("_", "-") for command in COMMANDS]
)
def test_each_command_prints_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"reviewmart {command}" in capsys.readouterr().out
