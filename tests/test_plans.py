"""Plan shape: checks stay native, no Cartesian products, nothing runs while plans are built."""

import pytest

from supplylint.operators.context import Workbooks
from supplylint.operators.groups import mark_repeats
from supplylint.operators.lookups import mark_found
from supplylint.plans import  partners
from supplylint.plans import products, sites, sourcing


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small):
    plan = physical_plan(sourcing.parts_without_description(spark, small))
    assert "PushedFilters: [IsNotNull(part_number), IsNull(description)]" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "partner_name" not in read_schema


def test_joins_of_checks_keep_out_of_the_driver(spark):
    # sides that grow with the sheets are not broadcast, however small these are
    rows = spark.createDataFrame([("s", 1, 1, 2, "a")], "submission_id string, part_no int, file_id long, row_no long, part string")
    found = mark_found(rows, rows, ["part"], ["part"], "found")
    repeated = mark_repeats(rows, ["part"], "repeated")
    for df in (found, repeated):
        assert "Broadcast" not in physical_plan(df)


def test_file_log_is_broadcast_once(spark, small):
    wb = Workbooks(spark, small)
    partners, sites, contacts = (wb.rows(sheet).select("submission_id", "file_id") for sheet in ("partners", "sites", "contacts"))
    rows = partners.union(sites).union(contacts)
    rows.collect()
    ran = physical_plan(rows).split("== Initial Plan ==")[0]
    assert ran.count("BroadcastHashJoin") == 3
    assert ran.count("- BroadcastExchange") == 1


@pytest.mark.parametrize(("build", "key"), [(partners.partners_suite, "higher_tier_partner_invalid_tier")])
def test_partners_of_other_sheets_keep_out_of_the_driver(spark, small, build, key):
    wb = Workbooks(spark, small)
    suite = build(wb)
    without_files = {line for line in physical_plan(suite.findings(wb.rows(suite.sheet), [key])).splitlines() if "BroadcastHashJoin" in line and "file_id" not in line}
    assert not without_files
