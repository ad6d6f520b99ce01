"""Change and streaming jobs on empty incoming tables: nothing applies,
nothing is counted, and every job still returns its columns."""

from __future__ import annotations

import shutil

import pytest
from shop_data import data_dir, schema_of

from shoplens.plans import changes as C
from shoplens.streaming import incoming as I
from shoplens.streaming import orders as O

INCOMING = ["incoming_orders", "incoming_order_items", "stock_adjustments", "customer_signups"]


@pytest.fixture(scope="module")
def quiet(spark, tmp_path_factory):
    src = data_dir("sf0.001")
    d = tmp_path_factory.mktemp("quiet")
    for name in ["shop_customers", "shop_products", "shop_orders", "shop_order_items", "product_listings"]:
        shutil.copy(f"{src}/{name}.parquet", d / f"{name}.parquet")
    for name in INCOMING:
        spark.read.parquet(f"{src}/{name}.parquet").limit(0).write.parquet(str(d / f"{name}.parquet"))
    return str(d)


def test_batch_jobs_on_no_batches(spark, quiet, tmp_path):
    sends = C.order_change_batches_apply(spark, quiet, out_dir=str(tmp_path / "a"))
    assert sends.count() == 0
    assert spark.read.parquet(str(tmp_path / "a" / "orders")).count() == spark.read.parquet(
        f"{quiet}/shop_orders.parquet").count()
    assert C.customer_signup_batches_apply(spark, quiet, out_dir=str(tmp_path / "s")).count() == 0
    assert C.incoming_order_checks(spark, quiet).count() == 0


@pytest.mark.parametrize("job", [I.incoming_orders_per_day_stream, I.incoming_status_counts_stream,
                                 I.product_stock_running_balance, I.signup_email_first_seen_stream])
def test_streams_on_no_rows(spark, quiet, tmp_path, job):
    got = job(spark, quiet, out_dir=str(tmp_path / "job"))
    assert got.count() == 0
    assert len(schema_of(got)) >= 3


def test_stream_apply_on_no_sends(spark, quiet, tmp_path):
    assert O.order_change_stream_apply(spark, quiet, out_dir=str(tmp_path / "st")).count() == 0
