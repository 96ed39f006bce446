"""Each query with reference SQL returns the same rows as that SQL run by DuckDB."""

import pytest

from starsync.plans import category_moves, extract_checks, facts, history, restatements
from starsync.plans.sql import reference_sql
from tests import oracle

QUERIES = {
    "stage_products": history.stage_products_all,
    "stage_customers": history.stage_customers_all,
    "load_dim_products": history.load_dim_products,
    "load_dim_customers": history.load_dim_customers,
    "load_dim_products_restamp": history.load_dim_products_restamp,
    "load_dim_customers_restamp": history.load_dim_customers_restamp,
    "current_products": history.current_products,
    "current_customers": history.current_customers,
    "dim_products_as_of": history.dim_products_as_of,
    "dim_customers_as_of": history.dim_customers_as_of,
    "order_dimension": history.order_dimension,
    "dim_products_in_category": history.dim_products_in_category,
    "restamp_differences": history.restamp_differences,
    "classify_product_changes": history.classify_product_changes,
    "classify_customer_changes": history.classify_customer_changes,
    "product_rows_added_or_changed": history.product_rows_added_or_changed,
    "product_rows_removed_or_changed": history.product_rows_removed_or_changed,
    "scd2_expire_changed": history.scd2_expire_changed,
    "scd2_insert_versions": history.scd2_insert_versions,
    "scd2_close_deleted": history.scd2_close_deleted,
    "sync_fact_orders": facts.sync_fact_orders,
    "stage_fact_orders": facts.stage_fact_orders,
    "stage_fact_orders_all_versions": facts.stage_fact_orders_all_versions,
    "classify_fact_changes": facts.classify_fact_changes,
    "merge_insert": facts.merge_insert,
    "merge_update": facts.merge_update,
    "merge_delete": facts.merge_delete,
    "warehouse_readout": facts.warehouse_readout,
    "calendar_fk_violations": facts.calendar_fk_violations,
    "dropped_order_lines": facts.dropped_order_lines,
    "sales_by_month_and_category": facts.sales_by_month_and_category,
    "revenue_restatements": restatements.revenue_restatements,
    "sales_by_category_when_entered": category_moves.sales_by_category_when_entered,
    "join_order_lines": facts.join_order_lines,
    "order_date_keys": facts.order_date_keys,
    "lookup_product_keys": facts.lookup_product_keys,
    "lookup_customer_keys": facts.lookup_customer_keys,
    "validate_extracts": extract_checks.validate_extracts,
    "quarantine_source_rows": extract_checks.quarantine_source_rows,
    "customer_id_collisions": extract_checks.customer_id_collisions,
    "products_without_category": extract_checks.products_without_category,
    "truncated_text_values": extract_checks.truncated_text_values,
    "order_key_changes": extract_checks.order_key_changes,
    "late_arriving_orders": extract_checks.late_arriving_orders,
    "orphan_order_lines": extract_checks.orphan_order_lines,
    "update_where": extract_checks.update_where,
    "delete_where": extract_checks.delete_where,
}

ORDERED = {"order_dimension"}


def test_every_reference_sql_has_a_query():
    assert set(reference_sql()) <= set(QUERIES)


def _check(spark, name, data_dir):
    df = QUERIES[name](spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    cols, want = oracle.duck_rows(reference_sql()[name], data_dir)
    assert list(df.columns) == cols
    assert oracle.same_rows(got, want), oracle.diff(got, want)
    if name in ORDERED:
        assert oracle.normalized(got) == oracle.normalized(want)


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_small_tables(spark, small, name):
    _check(spark, name, small)
