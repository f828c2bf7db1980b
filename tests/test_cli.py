import pytest

from shelfspark.cli import main
from shelfspark.queries import all_queries
from shelfspark.sources.inputs import read_table
from tests.support.tables import collect_tuples


@pytest.fixture(autouse=True)
def test_session(spark, monkeypatch):
    monkeypatch.setattr("shelfspark.cli.build_session", lambda master: spark)


def test_list_describes_all_queries(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition("(")[0] for line in lines[::2]] == list(all_queries())
    assert "sample_products(size, seed)" in lines


def test_run_passes_parameters_and_saves_result(spark, small_shop, tmp_path):
    main(
        ["run", "sample_products", small_shop, "size=2", "--save", f"{tmp_path}/sample"]
    )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/sample"), "draw_no") == [
        (1,),
        (2,),
    ]


def test_run_keeps_numeric_run_id_as_string(small_shop, tmp_path, capsys):
    main(
        [
            "run",
            "new_review_analysis",
            small_shop,
            f"output_dir={tmp_path}",
            "run_id=20250106",
        ]
    )
    assert "neutral" in capsys.readouterr().out
    assert list(tmp_path.glob("analysed_reviews/*-20250106"))


@pytest.mark.parametrize(
    ("assignment", "message"),
    [("weeks=2", "no parameter weeks"), ("size=two", "must be JSON")],
)
def test_run_rejects_invalid_parameter(small_shop, assignment, message):
    with pytest.raises(SystemExit, match=message):
        main(["run", "sample_products", small_shop, assignment])


def test_stream_runs_after_required_tables_are_imported(spark, small_shop, tmp_path):
    read_table(spark, small_shop, "shop_pages").write.parquet(
        f"{tmp_path}/landing/shop_pages"
    )
    stream_args = [
        "stream",
        "product_upsert",
        f"{tmp_path}/landing",
        f"{tmp_path}/warehouse",
    ]
    with pytest.raises(ValueError, match="needs the tables"):
        main(stream_args)
    main(["import", small_shop, f"{tmp_path}/warehouse", "products"])
    main(stream_args)
    main(["compact", f"{tmp_path}/warehouse", "--max-additions", "0"])
    assert len(list(tmp_path.glob("warehouse/products/*-snapshot-*"))) == 2
    names = collect_tuples(
        read_table(spark, f"{tmp_path}/warehouse", "products"), "name"
    )
    assert names == [("cup",), ("pot",), ("tea",), ("tea",)]


def test_sales_load_resumes_from_checkpoint(spark, small_shop, tmp_path, capsys):
    main(["import", small_shop, str(tmp_path), "products", "sales_counters"])
    for limit_args in (["--products", "1"], [], []):
        main(["sales-part", small_shop, str(tmp_path), "monday", *limit_args])
    expected_lines = [
        "loaded up to product 1",
        "loaded up to product 3",
        "no product was left",
    ]
    assert capsys.readouterr().out.splitlines() == expected_lines
    assert collect_tuples(
        read_table(spark, str(tmp_path), "sales_counters"), "prd_id"
    ) == [(1,), (3,)]


def test_new_listing_week_resets_completed_categories_to_pending(
    spark, small_shop, tmp_path
):
    main(["import", small_shop, str(tmp_path), "work_list"])
    for day, expected_done in (("2025-01-02", 5), ("2025-01-09", 0)):
        main(["listing-week", small_shop, str(tmp_path), day])
        assert (
            read_table(spark, str(tmp_path), "work_list").filter("is_done").count()
            == expected_done
        )
