"""Declared tables and how to read them.

Each table of the staff, shop and access-audit families has a declared
schema.  ``read_table`` reads a table's Parquet files with that schema, so a
file whose columns drift from the declaration fails at read time instead of
producing silently different types downstream.  Reading with an explicit
schema also spares Spark the footer-inference pass on every file, which
matters when a table has many thousands of files.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

# Declared column names and types of each table, in table order.
TABLE_SCHEMAS: dict[str, str] = {
    "departments": (
        "dept_id bigint, dept_name string, location string, budget decimal(12,2), "
        "manager_id bigint, created_at timestamp_ntz"
    ),
    "employees": (
        "emp_id bigint, first_name string, last_name string, email string, phone string, "
        "department string, dept_id bigint, manager_id bigint, salary decimal(10,2), "
        "hire_date date, status string, updated_at timestamp_ntz"
    ),
    "projects": (
        "project_id bigint, project_name string, dept_id bigint, budget decimal(12,2), "
        "status string, start_date date, end_date date, created_at timestamp_ntz"
    ),
    "assignments": (
        "employee_id bigint, project_id bigint, hours_worked decimal(6,1), work_date date, "
        "logged_at timestamp_ntz"
    ),
    "shop_customers": (
        "customer_id bigint, full_name string, email string, phone string, "
        "registration_date date, city string"
    ),
    "products": (
        "product_id bigint, product_name string, description string, category string, "
        "price decimal(12,2), discount_price decimal(12,2), stock_quantity int"
    ),
    "shop_orders": (
        "order_id bigint, customer_id bigint, order_date date, total_amount decimal(12,2), "
        "status string, ingested_at timestamp_ntz"
    ),
    "order_details": (
        "order_detail_id bigint, order_id bigint, product_id bigint, quantity int, "
        "unit_price decimal(12,2), ingested_at timestamp_ntz"
    ),
    "role_events": "seq bigint, role_name string, attribute string, value string",
    "membership_events": "seq bigint, member string, role_name string, granted boolean",
    "grant_events": (
        "seq bigint, role_name string, schema_name string, object_name string, "
        "privilege string, granted boolean"
    ),
    "db_objects": (
        "schema_name string, object_name string, kind string, owner string, "
        "created_seq bigint, dropped_seq bigint"
    ),
}

STAFF_TABLES = ("departments", "employees", "projects", "assignments")
SHOP_TABLES = ("shop_customers", "products", "shop_orders", "order_details")
AUDIT_TABLES = ("role_events", "membership_events", "grant_events", "db_objects")
ALL_TABLES = STAFF_TABLES + SHOP_TABLES + AUDIT_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of a table's Parquet data under a data directory."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a declared table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def column_names(name: str) -> list[str]:
    """Declared column names of a table, in order."""
    fields = re.split(r",\s*(?![^()]*\))", TABLE_SCHEMAS[name])
    return [field.strip().split(" ")[0] for field in fields]
