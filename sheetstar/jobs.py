"""Named jobs over a source folder.

Every function takes a SparkSession and the folder of landed tables and
returns the job's result as a DataFrame. Jobs that write layer tables write
them under ``sheetstar.session.lake_root`` (the shared checkpoint folder
unless ``spark.sheetstar.lake.dir`` names another one).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetstar.plans import catalog, landing, onboarding, outlook, quality, refresh, reports, silver
from sheetstar.plans.layers import Layers
from sheetstar.session import lake_root
from sheetstar.settings import DEFAULT
from sheetstar.sources.scratch import written
from sheetstar.sources.sinks import Lake
from sheetstar.sources.tables import Sources
from sheetstar.streaming.upsert import merge_workbooks


def _layers(spark: SparkSession, source_dir: str) -> Layers:
    return Layers.open(spark, source_dir, DEFAULT)


def _sales_by_name(L: Layers) -> tuple[DataFrame, DataFrame]:
    """The sales of both units with the customer's exact name in place of an id, for reports that only tell customers apart."""
    cash = silver.cash_amounts(L.bronze_cash_sales, keep=("nome",))
    return tuple(sales.withColumnRenamed("nome", "id_cliente") for sales in (cash, L.contract_terms))


# bronze
def bronze_cash_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cash unit sales of every branch revenue sheet, without forecast lines."""
    return _layers(spark, source_dir).bronze_cash_sales


def bronze_cash_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cash unit sale lines together with the forecast lines."""
    return _layers(spark, source_dir).bronze_cash_forecast


def bronze_processor_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processor billing amounts on dated revenue sheet lines."""
    return _layers(spark, source_dir).bronze_processor_revenue


def bronze_processor_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """All processor billing lines with blank dates repaired month by month."""
    return _layers(spark, source_dir).bronze_processor_forecast


def bronze_expenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both expense blocks of every branch expense sheet as long rows."""
    return _layers(spark, source_dir).bronze_expenses


def bronze_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit-sharing targets, one row per month line."""
    return _layers(spark, source_dir).bronze_targets


def bronze_instalment_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Instalment sales workbook rows with payment date and amount typed."""
    return _layers(spark, source_dir).bronze_instalment_sales


def bronze_budget(spark: SparkSession, source_dir: str) -> DataFrame:
    """The estimated income statement as it is."""
    return _layers(spark, source_dir).bronze_budget


def bronze_layer_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite the nine bronze tables; (tabela, linhas) of each."""
    return refresh.run_bronze(spark, source_dir, lake_root(spark, source_dir))


def silver_layer_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite the bronze tables from the landed rows, then the thirteen
    silver tables from them; (tabela, linhas) of the silver tables."""
    lake_dir = lake_root(spark, source_dir)
    refresh.run_bronze(spark, source_dir, lake_dir)
    return refresh.run_silver(spark, source_dir, lake_dir, DEFAULT)


def gold_layer_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite all earlier layers from the landed rows, then the fourteen
    gold marts from them; (tabela, linhas) of the marts."""
    silver_layer_refresh(spark, source_dir)
    return refresh.run_gold(spark, source_dir, lake_root(spark, source_dir), DEFAULT)


def daily_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole daily job; (camada, tabela, linhas) of the 36 tables."""
    return refresh.run_daily(spark, source_dir, lake_root(spark, source_dir), DEFAULT)


def unit_months_by_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh all layers, make their tables available to SQL, and query both
    units' months of 2025 with it."""
    daily_full_refresh(spark, source_dir)
    refresh.register_views(Lake(spark, lake_root(spark, source_dir)))
    return spark.sql(refresh.UNIT_MONTHS_SQL)


# silver
def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension over both units with gap-free ids by name."""
    return _layers(spark, source_dir).dim_customer


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller dimension with gap-free ids by name."""
    return _layers(spark, source_dir).dim_seller


def fact_expenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expense fact: unit, category, item, amount and month key."""
    return _layers(spark, source_dir).fact_expenses


def fact_processor_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processor billing fact with ids in date order and month keys."""
    return _layers(spark, source_dir).fact_processor_revenue


def fact_cash_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cash sales fact with customer ids, date keys and amounts."""
    return _layers(spark, source_dir).fact_cash_sales


def fact_instalment_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Instalment sales fact with terms, contract totals and due keys."""
    return _layers(spark, source_dir).fact_instalment_sales


def fact_seller_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale counts and totals per seller, first due day and amount."""
    return _layers(spark, source_dir).fact_seller_daily


def payment_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every instalment of every sale with amount and due key."""
    return _layers(spark, source_dir).payment_schedule


def fact_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative and monthly targets per unit and month."""
    return _layers(spark, source_dir).fact_targets


def fact_cash_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cash unit forecast fact: date key, name and amount."""
    return _layers(spark, source_dir).fact_cash_forecast


def fact_processor_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processor billing forecast fact: day key and amount."""
    return _layers(spark, source_dir).fact_processor_forecast


# gold
def monthly_pnl_cash(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly P&L of the cash unit over every calendar month."""
    return _layers(spark, source_dir).monthly_pnl_cash


def monthly_pnl_instalment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly P&L of the instalment unit with receivables and processor profit."""
    return _layers(spark, source_dir).monthly_pnl_instalment


def monthly_pnl_consolidated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consolidated monthly P&L of both units."""
    return _layers(spark, source_dir).monthly_pnl_consolidated


def annual_pnl_cash(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual P&L of the cash unit."""
    return _layers(spark, source_dir).annual_pnl_cash


def annual_pnl_instalment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual P&L of the instalment unit."""
    return _layers(spark, source_dir).annual_pnl_instalment


def annual_pnl_consolidated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual consolidated P&L of both units."""
    return _layers(spark, source_dir).annual_pnl_consolidated


def expense_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categorised expense lines of the income statement."""
    return _layers(spark, source_dir).expense_statement


def seller_ranking_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly seller ranking by contract total."""
    return _layers(spark, source_dir).seller_ranking_monthly


def seller_ranking_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily seller ranking over the last days of each month."""
    return _layers(spark, source_dir).seller_ranking_month_end


def seller_daily_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily seller report with names and truncated totals."""
    return _layers(spark, source_dir).seller_daily_report


def target_attainment_instalment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Instalment unit sale counts against its targets, graded."""
    return _layers(spark, source_dir).target_attainment_instalment


def target_attainment_cash(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cash unit targets in the attainment layout."""
    return _layers(spark, source_dir).target_attainment_cash


def cash_forecast_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cash unit revenue lines with forecasts for the dashboard."""
    return _layers(spark, source_dir).cash_forecast_report


def processor_forecast_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processor billing labelled actual or forecast by the cutoff month."""
    return _layers(spark, source_dir).processor_forecast_report


# reports
def seller_sales_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Instalment sales per seller name, year and quarter."""
    L = _layers(spark, source_dir)
    return reports.seller_sales_by_quarter(L.instalment_terms, L.dim_seller, L.dim_calendar)


def receivables_aging_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outstanding instalments per seller by months ahead of the as-of day."""
    return _layers(spark, source_dir).per_seller(
        lambda sales: reports.receivables_aging_by_seller(sales, DEFAULT.aging_as_of)
    )


def expense_category_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expense totals per unit, category and month."""
    return reports.expense_category_monthly(_layers(spark, source_dir).expense_amounts)


def actual_vs_forecast_cash_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cash unit actual sales against forecast lines per month."""
    return reports.actual_vs_forecast_cash_monthly(_layers(spark, source_dir).fact_cash_forecast)


def processor_vs_receivables_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processor billing against instalments due, per month."""
    L = _layers(spark, source_dir)
    return reports.processor_vs_receivables_reconciliation(L.processor_amounts, L.schedule_amounts)


def product_type_monthly_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Instalment sales mix per product type and month."""
    return reports.product_type_monthly_mix(_layers(spark, source_dir).instalment_terms)


def seller_monthly_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each seller's share of the month's contract total."""
    return reports.seller_monthly_share(_layers(spark, source_dir).fact_seller_daily)


def month_end_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each seller's monthly sales made in the last days."""
    return reports.month_end_sales_share(_layers(spark, source_dir).fact_seller_daily, DEFAULT)


def repeat_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """New and returning customers per month across both units."""
    return reports.repeat_customers_monthly(*_sales_by_name(_layers(spark, source_dir)))


def customer_value_both_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: counts and amounts in each unit, first and last purchase."""
    L = _layers(spark, source_dir)
    return reports.customer_value_both_units(L.dim_customer, L.fact_cash_sales, L.fact_instalment_sales)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers won per month and how many buy again in later months."""
    return reports.customer_cohort_retention(*_sales_by_name(_layers(spark, source_dir)))


def monthly_sales_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each month's instalment sales known after every delay."""
    L = _layers(spark, source_dir)
    return reports.monthly_sales_completeness(L.sales_rows, L.sources.landing_log)


def budget_vs_actual_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """The estimated income statement against the actual months."""
    L = _layers(spark, source_dir)
    return reports.budget_vs_actual_monthly(
        L.bronze_budget,
        L.sources.budget_accounts,
        L.monthly_pnl_cash,
        L.monthly_pnl_instalment,
        reports.expense_category_monthly(L.expense_amounts),
    )


def open_balance_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """What customers owe at every month's end."""
    return outlook.open_balance_monthly(_layers(spark, source_dir).contract_terms)


def income_statement_all_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Result per unit, category and month with all subtotals."""
    L = _layers(spark, source_dir)
    return outlook.income_statement_all_levels(L.cash_amounts, L.contract_terms, L.expense_amounts)


def cash_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each branch's revenue trend next to its hand-kept forecast and actual sales."""
    return outlook.cash_revenue_trend(_layers(spark, source_dir).bronze_cash_forecast)


def closing_adjustments(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each month's consolidated result moved since the books were closed."""
    S = Sources(spark, source_dir)
    known = S.landing_log.filter(F.col("recebido_em") < F.lit(DEFAULT.closing).cast(S.landing_log.schema["recebido_em"].dataType))
    at_closing = Layers(S.only_files(known.select("arquivo").distinct()), DEFAULT)
    return outlook.closing_adjustments(at_closing.monthly_pnl_consolidated, Layers(S, DEFAULT).monthly_pnl_consolidated)


def active_customers_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the customer sketch of every day, and estimate the active customers of the periods up to each."""
    L = _layers(spark, source_dir)
    lake = Lake(spark, lake_root(spark, source_dir))
    daily = lake.write("resumos", "r_clientes_por_dia", outlook.daily_customers(L.bronze_cash_sales, L.sales_mentions))
    lake.publish()
    return outlook.active_customers(daily)


def weekday_sales_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales count and amount per unit and weekday."""
    L = _layers(spark, source_dir)
    return reports.weekday_sales_profile(L.cash_amounts, L.instalment_terms, L.dim_calendar)


def late_file_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landings of monthly sales workbooks with their delay in days."""
    return reports.late_file_arrivals(Sources(spark, source_dir).landing_log)


def approx_distinct_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct instalment customers per month."""
    return reports.approx_distinct_customers_monthly(_layers(spark, source_dir).sales_mentions)


def approx_instalment_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated instalment amount percentiles per product type."""
    return reports.approx_instalment_value_quantiles(_layers(spark, source_dir).sales_rows)


# quality
def sheet_layout_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Layout check of every landed sheet file; the invalid ones are written to the quarantine table."""
    return refresh.run_layout_validation(spark, source_dir, lake_root(spark, source_dir))


def landing_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines received against lines used of every landed file."""
    L = _layers(spark, source_dir)
    S = L.sources
    return quality.landing_reconciliation(
        S.landing_log,
        {
            "receita": S.revenue_cells,
            "despesas": S.expense_cells,
            "metas": S.target_cells,
            "vendas_consig": S.instalment_rows,
        },
        {
            "receita": [L.bronze_cash_forecast, L.bronze_processor_revenue, L.bronze_processor_forecast],
            "despesas": [L.bronze_expenses],
            "metas": [L.bronze_targets],
            "vendas_consig": [L.sales_mentions],
        },
    )


def clean_sheet_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Table-safe column names of every sheet file."""
    S = Sources(spark, source_dir)
    return quality.clean_sheet_headers(S.revenue_cells, S.expense_cells, S.target_cells)


def sheet_cells_by_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sheet cell labelled with its column's header."""
    S = Sources(spark, source_dir)
    return quality.sheet_cells_by_header(S.revenue_cells, S.expense_cells, S.target_cells)


def money_text_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct money text, parsed."""
    S = Sources(spark, source_dir)
    return quality.money_text_parse(S.revenue_cells, S.expense_cells, S.instalment_rows)


def date_text_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct date text, parsed."""
    S = Sources(spark, source_dir)
    return quality.date_text_parse(S.revenue_cells, S.instalment_rows)


def month_name_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct expense month label, mapped to its month."""
    return quality.month_name_parse(Sources(spark, source_dir).expense_cells, DEFAULT.expense_year)


def expense_item_spelling_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expense items that miss a known cost line by case, spaces or accents."""
    return quality.expense_item_spelling_issues(spark, _layers(spark, source_dir).bronze_expenses)


def duplicate_sale_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the table of sales typed twice inside a workbook and return it."""
    return refresh.run_quality_table(spark, source_dir, lake_root(spark, source_dir), refresh.DUPLICATE_SALES_TABLE)


def customer_phone_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer names with more than one distinct phone."""
    return quality.customer_phone_conflicts(_layers(spark, source_dir).sales_mentions)


def unparseable_values_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the table of workbook rows whose date, amount or count cannot be used and return it."""
    return refresh.run_quality_table(spark, source_dir, lake_root(spark, source_dir), refresh.UNUSABLE_ROWS_TABLE)


def amount_typing_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale amounts that were probably typed with digits too many or too few."""
    L = _layers(spark, source_dir)
    return outlook.amount_typing_errors(outlook.sale_amounts(L.bronze_cash_sales, L.sales_rows))


def customer_name_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """The better-known name that each customer name may be a misspelling of."""
    L = _layers(spark, source_dir)
    return outlook.customer_name_corrections(L.bronze_cash_sales, L.sales_rows)


def seller_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the table of seller names that differ only by case or spacing and return it."""
    return refresh.run_quality_table(spark, source_dir, lake_root(spark, source_dir), refresh.SELLER_VARIANTS_TABLE)


def customer_identity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer name keys grouped into components through shared phones."""
    L = _layers(spark, source_dir)
    return quality.customer_identity_resolution(L.sales_mentions, L.bronze_cash_sales)


def _star_tables(L: Layers) -> dict[str, DataFrame]:
    """The silver star schema. Tables that others are built from are written first, so each is built once."""
    for name in ("dim_customer", "dim_seller", "fact_instalment_sales"):
        L.use(name, written(getattr(L, name), name))
    return {
        "dim_customer": L.dim_customer,
        "dim_seller": L.dim_seller,
        "dim_calendar": L.dim_calendar,
        "fact_expenses": L.fact_expenses,
        "fact_processor_revenue": L.fact_processor_revenue,
        "fact_cash_sales": L.fact_cash_sales,
        "fact_instalment_sales": L.fact_instalment_sales,
        "payment_schedule": L.payment_schedule,
    }


def check_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key integrity of the silver star schema."""
    return quality.check_keys(_star_tables(_layers(spark, source_dir)))


def profile_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column profile of the 36 tables of the daily refresh (which is run,
    overwriting the lake tables, before they are profiled)."""
    lake_dir = lake_root(spark, source_dir)
    refresh.run_daily(spark, source_dir, lake_dir, DEFAULT).collect()
    return quality.profile_tables(refresh.written_tables(Lake(spark, lake_dir)))


def layer_table_upgrade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the typed store of layer tables to its declaration; what was done to each of the 36 tables.

    The store is apart from the one that the daily refresh overwrites."""
    lake = Lake(spark, f"{lake_root(spark, source_dir)}/declaradas")
    return catalog.upgrade(lake, _layers(spark, source_dir), dt.datetime.now(dt.timezone.utc))


def layer_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the daily refresh and show the first and last rows of its 36 tables."""
    lake_dir = lake_root(spark, source_dir)
    refresh.run_daily(spark, source_dir, lake_dir, DEFAULT)
    return catalog.preview(Lake(spark, lake_dir))


# incremental
def incremental_workbook_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge every landed sales workbook into the bronze instalment table, from
    which the silver layer is built, replacing earlier landings of the same
    file; returns the merged table."""
    S = Sources(spark, source_dir)
    return merge_workbooks(Lake(spark, lake_root(spark, source_dir)), S.landing_log, S.instalment_rows)


def raw_sheet_csv_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the landed CSV exports into one grid table per kind; returns all their lines."""
    return landing.ingest_sheets(Lake(spark, lake_root(spark, source_dir)), Sources(spark, source_dir).landed_csv_files)


def raw_workbook_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the landed XLSX sales workbooks into instalment sales rows; returns them."""
    S = Sources(spark, source_dir)
    return onboarding.ingest_workbooks(Lake(spark, lake_root(spark, source_dir)), S.landed_workbooks)


def branch_onboarding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the raw files of new branches to the loaded data; returns the consolidated monthly result."""
    return onboarding.onboard(Lake(spark, lake_root(spark, source_dir)), Sources(spark, source_dir))


def incremental_sheet_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take the landed CSV exports on into the cash unit's monthly result.

    The first run stores the shares of the files that are loaded already; later
    runs go on from what is stored."""
    S = Sources(spark, source_dir)
    lake_dir = lake_root(spark, source_dir)
    if not Lake(spark, lake_dir).has(landing.INCREMENTAL, landing.SHARES_TABLE):
        landing.start_months(Lake(spark, lake_dir), S.revenue_cells, S.expense_cells)
    return landing.take_on(Lake(spark, lake_dir), S.landed_csv_files)
