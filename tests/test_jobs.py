"""CLI tests for the batch jobs, using small synthetic input files."""

import csv
import json
from datetime import date

import pytest

from tablewright import cli
from tablewright.operators.profiling import DataQualityError
from tablewright.operators.slicing import MIN_SLICE_ROWS_CONF
from tablewright.plans import retail_warehouse, strict_dates
from tablewright.queries.strict_dates import LOADED_DATES_SQL, strict_date_load
from tablewright.sources import schemas
from tablewright.sources.data_folder import table_path
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.tables import table, write_parquet, write_text


@pytest.fixture
def run(spark, monkeypatch):
    """Return a function that runs a CLI command in the test Spark session."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def delivered(tmp_path):
    """Return a function that writes lines to an input file and returns its path."""
    return lambda name, *lines: write_text(
        tmp_path / "in" / name, "\n".join(lines) + "\n"
    )


def read_csv_lines(output_dir) -> list[str]:
    """Return the header and rows as pipe-delimited strings, reading part files in name order."""
    records = []
    for part in sorted(output_dir.glob("part-*")):
        with part.open(encoding="utf-8", newline="") as file:
            header, *body = ("|".join(record) for record in csv.reader(file))
        records += body
    return [header, *records]


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.JOBS)


def test_query_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "hourly_trend: Traffic and mean response time" in capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        "audiobooks-clean",
        "audiobooks-match",
        "bank-split",
        "countries-load",
        "countries-replay",
        "deliveries-quarantine",
        "electricity-capability",
        "electricity-quarters",
        "electricity-sales",
        "export-table",
        "log-anomalies",
        "log-reports",
        "orders-etl",
        "profile",
        "sales-ledger",
        "sales-reports",
        "smartphones-prepare",
    ],
)
def test_missing_input_fails_before_writing_output(run, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="absent.parquet"):
        run(job, tmp_path / "absent.parquet", tmp_path / "out.parquet")
    assert not any(tmp_path.iterdir())


def test_orders_etl_overwrites_previous_outputs(run, delivered, small_dir, tmp_path):
    orders = delivered(
        "orders.csv",
        "order_id,customer_id,product,category,quantity,unit_price,order_date,country",
        "1,ann,mug,home,2,5,2024-02-01,X",
        "1,ann,mug,home,2,5,2024-02-01,X",
        "2,bo,jug,home,3,,,X",
        "3,,rug,home,1,90,2024-01-01,X",
    )
    run("orders-etl", table_path(small_dir, schemas.SHOP_ORDERS), tmp_path)
    run("orders-etl", orders, tmp_path)
    assert len(read_csv_lines(tmp_path / "clean_orders.csv")) == 3
    assert read_csv_lines(tmp_path / "top_customers.csv")[1:] == ["bo|15.0", "ann|10.0"]
    assert read_csv_lines(tmp_path / "top_products.csv") == [
        "product|quantity",
        "jug|3",
        "mug|2",
    ]
    assert read_csv_lines(tmp_path / "sales_by_month.csv")[1:] == ["2024-02|10.0"]
    duplicates = read_csv_lines(tmp_path / "quality" / "duplicates.csv")
    assert sorted(duplicates[1:]) == ["after|2|0|0", "before|4|1|1"]


def test_log_reports(spark, run, delivered, tmp_path):
    logs = delivered(
        "logs.csv",
        "timestamp,endpoint,method,status_code,response_time_ms,user_id,ip_address",
        "2024-09-08 00:30:00,/a,GET,200,10,u1,192.0.2.1",
        "2024-09-08 09:00:00,/a,GET,200,15,u2,192.0.2.2",
        "2024-09-08 09:00:05,/b,GET,200,90,,192.0.2.3",
    )
    run("log-reports", logs, tmp_path)
    assert dict(spark.table("logs").dtypes)["request_ts"] == "timestamp_ntz"
    summary = read_csv_lines(tmp_path / "log_summary.csv")
    assert summary[1:] == ["3|2|2|2024-09-08 00:30:00|2024-09-08 09:00:05"]
    ranking = read_csv_lines(tmp_path / "endpoint_latency_rank.csv")
    assert ranking[1:] == ["/b|1|90.0|90|1", "/a|2|12.5|15|2"]
    assert read_csv_lines(tmp_path / "hourly_trend.csv")[1:] == ["0|1|10.0", "9|2|52.5"]
    assert read_csv_lines(tmp_path / "errors_by_endpoint.csv") == [
        "endpoint|total_errors"
    ]


def test_hr_reports(spark, run, delivered, tmp_path):
    employees = delivered(
        "employees.csv",
        "employee_id,employee_name,department_id,manager_id,hire_date",
        "1,Zoë,5,,2020-01-01",
        "2,Yan,,1,2021-01-01",
    )
    departments = delivered(
        "departments.csv", "department_id,department_name", "5,Ops", "6,Lab"
    )
    salaries = delivered(
        "salaries.csv", "employee_id,salary,effective_date", "1,70,2024-01-01"
    )
    run("hr-reports", employees, departments, salaries, tmp_path)
    assert spark.table("departments").count() == 2
    assert read_csv_lines(tmp_path / "avg_salary_by_department.csv")[1:] == [
        "Ops|1|70.0",
        "|1|",
    ]
    assert read_csv_lines(tmp_path / "departments_without_employees.csv")[1:] == [
        "6|Lab||"
    ]
    assert "2|Yan|1|Zoë" in read_csv_lines(tmp_path / "employees_with_manager.csv")


def test_hr_organisation_uses_salaries_as_of_given_date(run, delivered, tmp_path):
    header = "employee_id,employee_name,department_id,manager_id,hire_date"
    employees = delivered("employees.csv", header, "1,A,5,,", "2,B,5,1,", "3,C,5,2,")
    departments = delivered("departments.csv", "department_id,department_name", "5,Ops")
    salaries = delivered(
        "salaries.csv",
        "employee_id,salary,effective_date",
        "3,70,2023-01-01",
        "3,90,2023-07-01",
    )
    run("hr-organisation", employees, departments, salaries, "2023-06-30", tmp_path)
    assert "3|complete|1|2" in read_csv_lines(tmp_path / "employee_reporting_chain.csv")
    assert sorted(read_csv_lines(tmp_path / "manager_org_rollup.csv")[1:]) == [
        "1|1|2|70",
        "2|1|1|70",
    ]
    assert read_csv_lines(tmp_path / "department_current_payroll.csv")[1:] == [
        "Ops|3|1|70|70.0"
    ]


def test_profile_infers_schema(run, delivered, tmp_path):
    readings = delivered(
        "x.csv", "temp.c,site name", "1,a", "2.5,b", "2.5,b", "NA,b", "5,"
    )
    run("profile", readings, tmp_path, "--bins", 2)
    columns = read_csv_lines(tmp_path / "columns.csv")[1:]
    assert columns == ["temp.c|1|double|5|2|4|1", "site name|2|string|5|2|4|1"]
    assert read_csv_lines(tmp_path / "duplicates.csv")[1:] == ["5|1|1"]
    assert read_csv_lines(tmp_path / "numbers.csv")[1].endswith(
        "|1.0|2.125|2.5|3.125|5.0"
    )
    histogram = read_csv_lines(tmp_path / "histograms.csv")[1:]
    assert histogram == ["temp.c|0|1.0|3.0|3", "temp.c|1|3.0|5.0|1"]
    assert read_csv_lines(tmp_path / "categories.csv")[1:] == ["site name|4|2|b|3"]


@pytest.mark.parametrize(
    "value, empty_report", [("7", "categories"), ("seven", "numbers")]
)
def test_profile_with_only_numeric_or_string_columns(
    run, delivered, tmp_path, value, empty_report
):
    run("profile", delivered("x.csv", "x", value), tmp_path)
    assert len(read_csv_lines(tmp_path / f"{empty_report}.csv")) == 1


def test_retail_forecast_extends_each_series(spark, run, delivered, tmp_path):
    header = "index,Store_ID,Date,Weekly_Sales"
    sales = delivered(
        "s.csv", header, "1,4,2024-05-03,50", "2,4,2024-05-10,50", "3,6,2024-05-03,8"
    )
    extras = delivered("e.csv", "index,Dept", "1,9", "2,9", "3,9")
    run("retail-forecast", sales, extras, tmp_path / "ahead.csv", "--weeks", 2)
    assert sorted(read_csv_lines(tmp_path / "ahead.csv")[1:]) == [
        "4|9|1|2024-05-17|50.0|50.0",
        "4|9|2|2024-05-24|50.0|50.0",
        "6|9|1|2024-05-17|8.0|8.0",
        "6|9|2|2024-05-24|8.0|8.0",
    ]


def test_csv_stream_populates_exportable_table(run, delivered, tmp_path):
    header = "timestamp,endpoint,method,status_code,response_time_ms,user_id,ip_address"
    for name, response in {"1": "500,NA", "2": "200,10"}.items():
        delivered(
            f"logs.csv/{name}.csv",
            header,
            f"2024-09-08 00:30:00,/a,GET,{response},,::1",
        )
        run("stream-endpoints", tmp_path / "in" / "logs.csv", tmp_path)
    run("export-table", tmp_path / "endpoint_hours", tmp_path / "hours.csv")
    assert read_csv_lines(tmp_path / "hours.csv")[1:] == [
        "2024-09-08 00:00:00|/a|2|1|0.5|10.0|10|1|10"
    ]


def test_outputs_are_globally_sorted_across_part_files(
    run, configure, small_dir, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({MIN_SLICE_ROWS_CONF: 50})
    orders = table_path(small_dir, schemas.SHOP_ORDERS)
    run("orders-export", orders, tmp_path / "sorted.csv")
    positions = [
        int(line.split("|")[0]) for line in read_csv_lines(tmp_path / "sorted.csv")[1:]
    ]
    assert len(list((tmp_path / "sorted.csv").glob("part-*"))) > 1
    assert positions == list(range(1, len(positions) + 1))

    run("sales-reports", orders, tmp_path)
    purchases = [
        line.split("|") for line in read_csv_lines(tmp_path / "running_total.csv")[1:]
    ]
    sort_keys = [(fields[0] or "~", fields[3] or "~") for fields in purchases]
    assert len(sort_keys) == len(positions) and sort_keys == sorted(sort_keys)
    ranks = [
        int(line.split("|")[3])
        for line in read_csv_lines(tmp_path / "customer_sales_rank.csv")[1:]
    ]
    assert ranks == sorted(ranks)


def test_health_merge(spark, run, delivered, tmp_path):
    inputs = [
        delivered(
            "health.csv",
            "user_id,date,average_heart_rate,average_glucose,sleep_hours,activity_level",
            "u,2024-03-01,60,90,7.5H,3",
            "u,someday,60,90,7h,3",
        ),
        delivered(
            "usage.csv",
            "user_id,date,supplement_name,dosage,dosage_unit,is_placebo,experiment_id",
            "u,2024-03-01,Zinc,250,mg,False,e-1",
        ),
        delivered(
            "experiments.csv",
            "experiment_id,name,description",
            "e-1,Sleep,Longer nights",
        ),
        delivered("profiles.csv", "user_id,email,age", "u,u@example.org,25.0"),
    ]
    run("health-merge", *inputs, tmp_path)
    (record,) = rows(spark.read.parquet(str(tmp_path / "daily_health.parquet")))
    assert record[2:] == (
        "u@example.org",
        "18-25",
        "Sleep",
        "Zinc",
        0.25,
        False,
        60,
        90,
        7.5,
        3,
    )
    rejected_df = spark.read.parquet(str(tmp_path / "rejected" / "user_health.parquet"))
    assert rows(rejected_df.select("log_date", "reason")) == [("someday", "bad_date")]
    assert "date|2|date|1|12|1|0" in read_csv_lines(
        tmp_path / "quality" / "columns.csv"
    )


def test_audiobooks_without_ids_keep_last_duplicate(spark, run, delivered, tmp_path):
    listings = delivered(
        "books.csv",
        "name,author,narrator,time,releasedate,language,stars,price",
        "Tide,Writtenby:A,Narratedby:N,1 hr,01-01-20,welsh,Not rated yet,Free",
        "Tide,Writtenby:A,Narratedby:N,1 hr,01-01-99,WELSH,Not rated yet,Free",
        "Ebb,Writtenby:A,Narratedby:N,1 hr,01-01-99,welsh,Not rated yet,ask",
    )
    run("audiobooks-clean", listings, tmp_path)
    clean_rows = read_csv_lines(tmp_path / "audiobooks_clean.csv")[1:]
    assert clean_rows == ["2|Tide|A|N|1999-01-01|Welsh|0.0|||60"]
    rejected_df = spark.read.parquet(str(tmp_path / "rejected" / "audiobooks.parquet"))
    assert rows(rejected_df.select("title", "reason")) == [("Ebb", "bad_price")]


def test_retail_clean(spark, run, tmp_path):
    sales = [(1, 4, "2024-05-03", 12_000.0), (2, 4, "2023-05-05", 13_000.25)]
    schema = "index int, Store_ID int, Date string, Weekly_Sales double"
    table(spark, schema, sales).createOrReplaceTempView("weekly")
    extras = write_parquet(
        tmp_path / "extras.parquet",
        "index int, IsHoliday int, CPI double, Unemployment double, Dept int",
        [(1, 0, 200.0, None, 9), (2, 1, None, 7.0, 9)],
    )
    run("retail-clean", "weekly", extras, tmp_path)
    assert "4|5|9|0|12000.0|200.0|7.0" in read_csv_lines(tmp_path / "clean_sales.csv")
    assert read_csv_lines(tmp_path / "monthly_sales.csv") == [
        "month|avg_sales",
        "5|12500.12",
    ]


def test_bank_split(run, delivered, tmp_path):
    campaign = delivered(
        "campaign.csv",
        "client_id,age,job,marital,education,credit_default,mortgage,month,day,contact_duration,"
        "number_contacts,previous_campaign_contacts,previous_outcome,cons_price_idx,"
        "euribor_three_months,campaign_outcome",
        "7,41,admin.,single,unknown,unknown,yes,mar,4,90,2,0,failure,93.5,4.1,yes",
    )
    run("bank-split", campaign, tmp_path, "--year", 2023)
    assert read_csv_lines(tmp_path / "client.csv")[1:] == [
        "7|41|admin_|single||false|true"
    ]
    assert read_csv_lines(tmp_path / "campaign.csv")[1:] == [
        "7|2|90|0|false|true|2023-03-04"
    ]
    assert read_csv_lines(tmp_path / "economics.csv")[1:] == ["7|93.5|4.1"]
    assert "mortgage|yes|1" in read_csv_lines(tmp_path / "quality" / "flag_values.csv")


def test_electricity_sales_reads_csv_and_parquet(spark, run, delivered, tmp_path):
    csv_path = delivered(
        "sales.csv",
        ",".join(schemas.ELECTRICITY_SALES.columns),
        '2024-07,Q,"North, ""Far""",RS,residential,0.0001,cents',
        "2024-07,Q,North,IN,industrial,2,cents",
        "2024-07,Q,North,RS,residential,cheap,cents",
    )
    data = [("2024-07", "Q", "North", "RS", "residential", 0.0001, "cents")]
    parquet_path = write_parquet(
        tmp_path / "sales.parquet", schemas.ELECTRICITY_SALES, data
    )
    for source in (parquet_path, csv_path):
        run("electricity-sales", source, tmp_path / "prices.csv")
        actual = read_csv_lines(tmp_path / "prices.csv")
        assert actual == [
            "year|month|stateid|price|price-units",
            "2024|07|Q|1.0E-4|cents",
        ]
    rejected_df = spark.read.parquet(str(tmp_path / "prices_rejected.parquet"))
    assert rows(rejected_df.select("record_id", "reason")) == [(3, "bad_number")]
    with pytest.raises(ValueError, match="prices.txt"):
        run("electricity-sales", csv_path, tmp_path / "prices.txt")


def test_electricity_capability_flattens_json_array(spark, run, delivered, tmp_path):
    plants = delivered(
        "plants.json", json.dumps([{"a": {"b": 1}}, {"late": {"on": True}}, 3])
    )
    run("electricity-capability", plants, tmp_path / "plants.parquet")
    flattened_df = spark.read.parquet(str(tmp_path / "plants.parquet"))
    assert flattened_df.columns == ["record_id", "a.b", "late.on"]
    assert_same_rows(flattened_df, [(1, 1, None), (2, None, True)])
    assert (
        spark.read.parquet(str(tmp_path / "plants_rejected.parquet")).first().body
        == "3"
    )


def test_smartphones_prepare_ignores_extra_columns(spark, run, delivered, tmp_path):
    phones = delivered(
        "phones.csv",
        "has_5g," + ",".join(schemas.SMARTPHONES.columns),
        "1,acme,One,19900,,2.2,4000,6,6.1,droid",
        "1,acme,Two,9900,7.5,2.2,,6,6.1,droid",
        "acme,Short,9900,7.5,2.2,3000,6,6.1,droid",
    )
    run("smartphones-prepare", phones, tmp_path)
    prepared = rows(spark.read.parquet(str(tmp_path / "smartphones.parquet")))
    assert prepared == [(1, "acme", "droid", 199.0, None, 2.2, 4000.0, 6.1)]
    rejected = rows(
        spark.read.parquet(str(tmp_path / "rejected" / "smartphones.parquet"))
    )
    assert rejected == [(3, "acme,Short,9900,7.5,2.2,3000,6,6.1,droid", "bad_fields")]


def test_countries_load_reads_json_array(run, delivered, tmp_path):
    languages = {"b": {"name": "B"}, "a": "A"}
    responses = [
        {
            "name": {"common": "Ås"},
            "region": "N",
            "population": 5,
            "area": 9.5,
            "cca3": "ASA",
        },
        {
            "name": {"common": "Bo"},
            "region": "N",
            "population": 8,
            "languages": languages,
        },
    ]
    run(
        "countries-load",
        delivered("all.json", json.dumps(responses, indent=2)),
        tmp_path,
    )
    (archive,) = (tmp_path / "raw" / "countries.jsonl").glob("part-*")
    archived = [json.loads(line)["body"] for line in archive.read_bytes().splitlines()]
    assert [json.loads(body) for body in archived] == responses
    assert "2|Bo|||N||8||B||" in read_csv_lines(tmp_path / "countries.csv")
    assert read_csv_lines(tmp_path / "countries_by_region.csv")[1:] == [
        "N|1|13|6.5|9.5"
    ]
    assert read_csv_lines(tmp_path / "largest_by_population.csv")[1:] == [
        "Bo|N|8",
        "Ås|N|5",
    ]
    assert read_csv_lines(tmp_path / "largest_by_area.csv")[1:] == ["Ås|N|9.5", "Bo|N|"]


def test_quarantine_removes_stale_partitions(run, odd_dir, empty_dir, tmp_path):
    accepted_dir = tmp_path / "records.parquet" / "outcome=accepted"
    run("deliveries-quarantine", table_path(odd_dir, schemas.LANDED_RECORDS), tmp_path)
    assert len(list(accepted_dir.glob("kind=*"))) == 4
    run(
        "deliveries-quarantine", table_path(empty_dir, schemas.LANDED_RECORDS), tmp_path
    )
    assert not list(accepted_dir.glob("kind=*"))


def test_quarantine_preserves_all_records(spark, run, odd_dir, tmp_path):
    input_path = table_path(odd_dir, schemas.LANDED_RECORDS)
    run("deliveries-quarantine", input_path, tmp_path)
    output_df = spark.read.parquet(str(tmp_path / "records.parquet"))
    assert_same_rows(
        output_df.select(*schemas.LANDED_RECORDS.columns),
        spark.read.parquet(input_path),
    )


def test_query_exports_results_and_rejects_unknown_names(run, odd_dir, tmp_path):
    run("query", "departments_without_employees", odd_dir, tmp_path / "out.csv")
    assert read_csv_lines(tmp_path / "out.csv")[1:] == ["2|Vacant||"]
    with pytest.raises(ValueError, match="no query nonsense"):
        run("query", "nonsense", odd_dir, tmp_path / "out.csv")


@pytest.mark.parametrize("job", ["countries-load", "countries-replay"])
def test_countries_archive_preserves_raw_json_for_replay(run, delivered, tmp_path, job):
    response = '{"area": 1.10,\n  "x": 0.12345678901234567890123, "cca3": "ASA"}'
    run(
        "countries-load",
        delivered("all of it.json", f"[{response}, 7]"),
        tmp_path / "a",
    )
    archive = tmp_path / "a" / "raw" / "countries.jsonl"
    lines = [
        line
        for part in archive.glob("part-*")
        for line in part.read_bytes().splitlines()
    ]
    assert [json.loads(line)["body"] for line in lines] == [response, "7"]
    run(job, archive, tmp_path / "b")
    assert read_csv_lines(tmp_path / "b" / "countries.csv")[1:] == ["1|||||||1.1|||ASA"]


def test_log_reports_support_multiline_csv(run, delivered, tmp_path):
    header = "timestamp,endpoint,method,status_code,response_time_ms,user_id,ip_address"
    logs = delivered(
        "logs.csv", header, '2024-09-08 00:30:00,"/a\nb",GET,200,10,u1,::1'
    )
    run("--multiline", "true", "log-reports", logs, tmp_path)
    assert read_csv_lines(tmp_path / "requests_by_endpoint.csv")[1:] == ["/a\nb|1"]


def test_orders_etl_parses_configured_date_formats(run, delivered, tmp_path):
    orders = delivered(
        "orders.csv",
        "order_id,customer_id,product,category,quantity,unit_price,order_date,country",
        "1,ann,mug,home,2,5,2025-01-10 08:30:00,X",
        "2,ann,mug,home,1,5,03/02/2025,",
    )
    run(
        "orders-etl",
        orders,
        tmp_path,
        "--date-formats",
        "yyyy-MM-dd HH:mm:ss",
        "dd/MM/yyyy",
    )
    assert read_csv_lines(tmp_path / "sales_by_month.csv")[1:] == [
        "2025-01|10.0",
        "2025-02|5.0",
    ]
    profile = read_csv_lines(tmp_path / "quality" / "columns.csv")
    assert {"before|country|8|string|2|8|1|1", "after|country|8|string|2|9|1|1"} <= set(
        profile
    )


def test_sales_reports_support_decimal_amounts(run, delivered, tmp_path):
    header = "order_id,customer_id,customer_name,order_date,category,product,sales"
    orders = delivered(
        "o.csv", header, "1,a,A,2024-01-01,c,p,19.99", "2,a,A,2024-01-02,c,q,0.02"
    )
    run("sales-reports", orders, tmp_path, "--amount-type", "decimal(18,2)")
    assert (
        read_csv_lines(tmp_path / "running_total.csv")[-1]
        == "a|A|2|2024-01-02|q|0.02|20.01"
    )
    assert (
        read_csv_lines(tmp_path / "category_average_delta.csv")[1]
        == "1|c|p|19.99|10.01|9.99"
    )


@pytest.mark.parametrize("price_type", ["double", "decimal(20,4)"])
def test_sales_ledger(spark, run, delivered, tmp_path, price_type):
    orders = delivered(
        "orders.csv",
        "order_id,customer_id,order_date,quantity,unit_price",
        "1,ann,2024-02-01,3,1.005",
        "2,ann,2024-02-09,-1,19.99",
        "3,ann,never,1,20",
        "4,ann,2024-02-09,,1",
        "5,ann,2024-02-09,1,NaN",
        "6,ann,2024-02-09,1,-1000000000000",
    )
    run("sales-ledger", orders, tmp_path, "--price-type", price_type)
    assert read_csv_lines(tmp_path / "ledger.csv")[1:] == [
        "ann|2024-02-01|2|3.03|-19.99|-16.96|-16.96",
        "ann||1|20.00|0.00|20.00|3.04",
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "rejected" / "orders.parquet"))
    expected_reasons = [(4, "no_quantity"), (5, "no_price"), (6, "price_out_of_range")]
    assert_same_rows(rejected_df.select("order_id", "reason"), expected_reasons)


def test_electricity_quarterly_changes(run, tmp_path):
    def make_price(period, amount):
        return "electricity_sales", f"{period},Q,,,residential,{amount},c"

    def make_plant(period, name, value):
        metadata = {
            "state": {"id": "Q"},
            "source": {"description": "wind"},
            "plant": {"name": name},
        }
        document = {
            "period": period,
            "capability": {"summer": {"value": value}},
            **metadata,
        }
        return "electricity_capability", json.dumps(document)

    prices = {"2023-11": 8, "2023-12": 12, "2024-01": 15, "2024-07": 9, "2024-13": 1}
    plants = [
        ("2024-01", "a", 1),
        ("2024-01", "b", 2),
        ("2024-02", "a", 5),
        ("2024-02", "a", "6"),
    ]
    payloads = [make_price("2024-01", 99), *map(make_price, prices, prices.values())]
    payloads += [make_plant(*reading) for reading in plants]
    data = [
        {"record_id": n, "feed": feed, "body": body}
        for n, (feed, body) in enumerate(payloads)
    ]
    input_path = write_parquet(
        tmp_path / "landed.parquet", schemas.LANDED_RECORDS, data
    )
    run("electricity-quarters", input_path, tmp_path / "quarters.csv")
    assert read_csv_lines(tmp_path / "quarters.csv")[1:] == [
        "capability|Q|wind|2024-01-01|4.0||",
        "price|Q|residential|2023-10-01|10.0||",
        "price|Q|residential|2024-01-01|15.0|10.0|1.5",
        "price|Q|residential|2024-07-01|9.0||",
    ]


def test_warehouse_reads_jdbc_with_connection_properties(
    spark, run, delivered, tmp_path
):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    data = [
        (1, 4, "2024-05-03", 5.0),
        (2, 4, "someday", 6.0),
        (3, 8, "2024-05-03", None),
    ]
    sales = table(spark, schemas.GROCERY_SALES, data)
    url = f"jdbc:derby:memory:{tmp_path.name}"
    # Dummy test credentials. The table exists only in this user's schema.
    sales.coalesce(1).write.jdbc(
        f"{url};create=true", "weekly", properties={"user": "clerk"}
    )
    extras = [
        (1, 9, 0, "B", 70),
        (1, 7, 1, "A", None),
        (2, 9, 1, None, 70),
        (5, 1, 1, "C", 1),
    ]
    extras = write_parquet(
        tmp_path / "extras.parquet", retail_warehouse.EXTRAS_INPUT, extras
    )
    props_path = delivered("login.properties", "# read only", "user = clerk")
    run(
        "retail-warehouse",
        "weekly",
        extras,
        tmp_path,
        "--database",
        url,
        "--properties",
        props_path,
    )

    names = retail_warehouse.Warehouse._fields
    facts, stores, weeks = (
        spark.read.parquet(f"{tmp_path}/{name}.parquet") for name in names
    )
    week_key = 20240503
    assert_same_rows(
        facts,
        [(1, 4, week_key, 7, 5.0), (2, 4, 0, 9, 6.0), (3, 8, week_key, None, None)],
    )
    assert_same_rows(stores, [(4, 4, "A", 70), (8, 8, None, None)])
    assert_same_rows(
        weeks, [(week_key, date(2024, 5, 3), 5, True), (0, None, None, None)]
    )
    with_duplicate_stores = retail_warehouse.Warehouse(
        facts, stores.union(stores), weeks
    )
    with pytest.raises(DataQualityError, match="6 facts with a store"):
        retail_warehouse.check_warehouse(with_duplicate_stores, sales)


def test_invalid_date_fails_load_and_preserves_previous_output(
    spark, run, delivered, tmp_path
):
    output = tmp_path / "days.parquet"
    valid_path = delivered("a.csv", "n,day", "1,31/12/2024", "2,")
    run("dates-load", valid_path, output, "day", "dd/MM/yyyy")
    invalid_path = delivered("b.csv", "n,day", "3,01/01/2025", "4,31/02/2025")
    with pytest.raises(
        strict_dates.InvalidDateError, match="day is no dd/MM/yyyy date: 31/02/2025"
    ):
        run("dates-load", invalid_path, output, "day", "dd/MM/yyyy")
    assert_same_rows(
        spark.read.parquet(str(output)), [("1", date(2024, 12, 31)), ("2", None)]
    )

    run("dates-quarantine", invalid_path, output, "day", "dd/MM/yyyy")
    assert rows(spark.read.parquet(str(output))) == [("3", date(2025, 1, 1))]
    rejected_df = spark.read.parquet(str(tmp_path / "days_rejected.parquet"))
    assert rows(rejected_df) == [("4", "31/02/2025", "bad_date")]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_strict_date_load_reconciles_row_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    report = strict_date_load(spark, data_dir)
    assert_matches_sql(report.drop("offending_text"), LOADED_DATES_SQL, data_dir)
    assert all(
        row.refused == (row.offending_text is not None) for row in report.collect()
    )
