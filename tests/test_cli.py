from rentmart.cli import main
from rentmart.registry import discover_queries


def test_list_prints_all_queries_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_writes_parquet_output(spark, sample_dir, tmp_path):
    main(
        [
            "query",
            "multi_year_stay_offers",
            "--data",
            sample_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3


def test_end_to_end_from_landing_to_trial_cleanse(spark, odd_dir, tmp_path, capsys):
    landing_args = ["--landing", f"{tmp_path}/landing"]
    warehouse_args = ["--warehouse", f"{tmp_path}/warehouse"]
    main(["land", "--data", odd_dir, *landing_args])
    main(["refresh", *landing_args, *warehouse_args, "--prefix", "first_session"])
    assert "rent_vs_occupancy" in capsys.readouterr().out

    statement = "SELECT concat('Rent in ', city1) FROM analyst_report.rent_increase"
    main(["sql", statement, *warehouse_args, "--prefix", "analyst"])
    assert "Rent in Austin" in capsys.readouterr().out

    main(["query", "calendar_occupancy", *warehouse_args, "--prefix", "planner"])
    assert "2020-06-01" in capsys.readouterr().out

    main(
        [
            "cleanse",
            "host",
            "--limit",
            "1",
            *warehouse_args,
            "--prefix",
            "second_session",
        ]
    )
    assert spark.table("second_session_cleansed.host_trial").count() == 1


def test_load_infers_schema_of_arbitrary_csv(spark, tmp_path):
    (tmp_path / "permits.csv").write_text(
        'ID,fee,open,issued,note\n1,"$1,200",t,2020-01-31,"a\nb"'
    )
    warehouse_args = ["--warehouse", f"{tmp_path}/warehouse", "--prefix", "one_off"]
    main(["load", "permits", "--csv", f"{tmp_path}/permits.csv", *warehouse_args])
    permits = spark.table("one_off_staging.permits")
    assert [dtype for _, dtype in permits.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "date",
        "string",
    ]
    assert tuple(permits.drop("issued").first()) == (1, 1200.0, True, "a\nb")
