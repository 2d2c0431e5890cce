"""The layered tables of one source folder, built lazily and once.

``Layers`` wires the bronze, silver and gold functions together. Each table is
built on first use and kept, so a mart that needs the customer dimension and
the instalment fact builds each once per plan. A refresh passes tables it has
already written (and re-read) as ``frames``, so later layers start from the
stored tables instead of re-deriving them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sheetstar.plans import bronze, gold, silver
from sheetstar.settings import DEFAULT, Settings
from sheetstar.sources.tables import Sources


class Layers:
    def __init__(self, sources: Sources, settings: Settings = DEFAULT, frames: dict[str, DataFrame] | None = None):
        self.sources = sources
        self.settings = settings
        self.spark: SparkSession = sources.spark
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> Layers:
        return cls(Sources(spark, source_dir), settings)

    def use(self, name: str, df: DataFrame) -> DataFrame:
        """Take ``df`` as the table ``name`` from now on (a stored copy)."""
        self._frames[name] = df
        return df

    def _get(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = build()
        return self._frames[name]

    # bronze
    @property
    def bronze_cash_sales(self) -> DataFrame:
        return self._get("bronze_cash_sales", lambda: bronze.cash_sales(self.sources.revenue_cells))

    @property
    def bronze_cash_forecast(self) -> DataFrame:
        return self._get("bronze_cash_forecast", lambda: bronze.cash_forecast(self.sources.revenue_cells))

    @property
    def bronze_processor_revenue(self) -> DataFrame:
        return self._get("bronze_processor_revenue", lambda: bronze.processor_revenue(self.sources.revenue_cells))

    @property
    def bronze_processor_forecast(self) -> DataFrame:
        return self._get("bronze_processor_forecast", lambda: bronze.processor_forecast(self.sources.revenue_cells))

    @property
    def bronze_expenses(self) -> DataFrame:
        return self._get("bronze_expenses", lambda: bronze.expenses(self.sources.expense_cells))

    @property
    def bronze_targets(self) -> DataFrame:
        return self._get("bronze_targets", lambda: bronze.targets(self.sources.target_cells))

    @property
    def bronze_instalment_sales(self) -> DataFrame:
        return self._get("bronze_instalment_sales", lambda: bronze.instalment_sales(self.sources.instalment_rows))

    @property
    def sales_rows(self) -> DataFrame:
        """The bronze instalment sales without their comments, which may run to
        several KB a row and would go through every shuffle."""
        return self._stored_or(
            "bronze_instalment_sales",
            "sales_rows",
            lambda: bronze.instalment_sales(self.sources.instalment_rows.drop("comentarios")),
        )

    @property
    def sales_mentions(self) -> DataFrame:
        """``sales_rows`` with the rows of workbooks that landed twice still
        repeated, for results that a repeated row cannot change."""
        return self._stored_or(
            "bronze_instalment_sales",
            "sales_mentions",
            lambda: bronze.typed_sales(self.sources.instalment_rows.drop("comentarios")),
        )

    @property
    def bronze_budget(self) -> DataFrame:
        return self._get("bronze_budget", lambda: bronze.budget(self.sources.budget_rows))

    # silver
    @property
    def dim_customer(self) -> DataFrame:
        return self._get(
            "dim_customer", lambda: silver.dim_customer(self.sales_mentions, self.bronze_cash_sales)
        )

    @property
    def dim_seller(self) -> DataFrame:
        return self._get("dim_seller", lambda: silver.dim_seller(self.sales_mentions))

    @property
    def dim_calendar(self) -> DataFrame:
        return self._get("dim_calendar", lambda: silver.dim_calendar(self.spark, self.settings))

    @property
    def fact_expenses(self) -> DataFrame:
        return self._get("fact_expenses", lambda: silver.fact_expenses(self.bronze_expenses, self.settings))

    @property
    def fact_processor_revenue(self) -> DataFrame:
        return self._get(
            "fact_processor_revenue", lambda: silver.fact_processor_revenue(self.bronze_processor_revenue)
        )

    @property
    def fact_cash_sales(self) -> DataFrame:
        return self._get("fact_cash_sales", lambda: silver.fact_cash_sales(self.bronze_cash_sales, self.dim_customer))

    @property
    def fact_instalment_sales(self) -> DataFrame:
        return self._get(
            "fact_instalment_sales",
            lambda: silver.fact_instalment_sales(self.sales_rows, self.dim_customer, self.dim_seller),
        )

    @property
    def fact_seller_daily(self) -> DataFrame:
        return self._get(
            "fact_seller_daily", lambda: silver.fact_seller_daily(self.instalment_terms, self.settings)
        )

    @property
    def payment_schedule(self) -> DataFrame:
        return self._get("payment_schedule", lambda: silver.payment_schedule(self.fact_instalment_sales))

    @property
    def fact_targets(self) -> DataFrame:
        return self._get("fact_targets", lambda: silver.fact_targets(self.bronze_targets))

    @property
    def fact_cash_forecast(self) -> DataFrame:
        return self._get("fact_cash_forecast", lambda: silver.fact_cash_forecast(self.bronze_cash_forecast))

    @property
    def fact_processor_forecast(self) -> DataFrame:
        return self._get(
            "fact_processor_forecast", lambda: silver.fact_processor_forecast(self.bronze_processor_forecast)
        )

    # id-free views of the facts, for marts that only sum them; a stored
    # fact (from a refresh) is used when there is one
    def _stored_or(self, fact: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if fact in self._frames:
            return self._frames[fact]
        return self._get(name, build)

    @property
    def expense_amounts(self) -> DataFrame:
        return self._stored_or(
            "fact_expenses", "expense_amounts", lambda: silver.expense_lines(self.bronze_expenses, self.settings)
        )

    @property
    def processor_amounts(self) -> DataFrame:
        return self._stored_or(
            "fact_processor_revenue",
            "processor_amounts",
            lambda: silver.processor_amounts(self.bronze_processor_revenue),
        )

    @property
    def cash_amounts(self) -> DataFrame:
        return self._stored_or(
            "fact_cash_sales", "cash_amounts", lambda: silver.cash_amounts(self.bronze_cash_sales)
        )

    @property
    def instalment_terms(self) -> DataFrame:
        return self._stored_or(
            "fact_instalment_sales",
            "instalment_terms",
            lambda: silver.instalment_terms(self.sales_rows, self.dim_seller),
        )

    def per_seller(self, report: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """``report`` over the instalment sales, which makes a few groups for each ``id_vendedor``.

        Unless the sales are stored with their ids, they are grouped by the seller's
        name, and only the groups look up ids, so the sales themselves are not shuffled."""
        if "fact_instalment_sales" in self._frames:
            return report(self._frames["fact_instalment_sales"])
        named = silver.contract_terms(self.sales_rows, keep=("vendedor",))
        return silver.seller_ids(report(named.withColumnRenamed("vendedor", "id_vendedor")), self.dim_seller)

    @property
    def contract_terms(self) -> DataFrame:
        """The instalment sales without any ids, for marts that need no seller."""
        return self._stored_or(
            "fact_instalment_sales", "contract_terms", lambda: silver.contract_terms(self.sales_rows)
        )

    @property
    def schedule_amounts(self) -> DataFrame:
        return self._stored_or(
            "payment_schedule", "schedule_amounts", lambda: silver.schedule_amounts(self.contract_terms)
        )

    # gold
    @property
    def monthly_pnl_cash(self) -> DataFrame:
        return self._get(
            "monthly_pnl_cash",
            lambda: gold.monthly_pnl_cash(self.spark, self.cash_amounts, self.expense_amounts, self.settings),
        )

    @property
    def monthly_pnl_instalment(self) -> DataFrame:
        return self._get(
            "monthly_pnl_instalment",
            lambda: gold.monthly_pnl_instalment(
                self.spark,
                self.contract_terms,
                self.expense_amounts,
                self.processor_amounts,
                self.settings,
            ),
        )

    @property
    def monthly_pnl_consolidated(self) -> DataFrame:
        return self._get(
            "monthly_pnl_consolidated",
            lambda: gold.monthly_pnl_consolidated(self.monthly_pnl_cash, self.monthly_pnl_instalment),
        )

    @property
    def annual_pnl_cash(self) -> DataFrame:
        return self._get("annual_pnl_cash", lambda: gold.annual_pnl(self.monthly_pnl_cash, growth="percent"))

    @property
    def annual_pnl_instalment(self) -> DataFrame:
        return self._get("annual_pnl_instalment", lambda: gold.annual_pnl(self.monthly_pnl_instalment, growth="ratio"))

    @property
    def annual_pnl_consolidated(self) -> DataFrame:
        return self._get(
            "annual_pnl_consolidated",
            lambda: gold.annual_pnl(self.monthly_pnl_consolidated, growth="percent", integer=True),
        )

    @property
    def expense_statement(self) -> DataFrame:
        return self._get("expense_statement", lambda: gold.expense_statement(self.fact_expenses))

    @property
    def seller_ranking_monthly(self) -> DataFrame:
        return self._get("seller_ranking_monthly", lambda: gold.seller_ranking_monthly(self.fact_seller_daily))

    @property
    def seller_ranking_month_end(self) -> DataFrame:
        return self._get(
            "seller_ranking_month_end", lambda: gold.seller_ranking_month_end(self.fact_seller_daily, self.settings)
        )

    @property
    def seller_daily_report(self) -> DataFrame:
        return self._get(
            "seller_daily_report", lambda: gold.seller_daily_report(self.fact_seller_daily, self.dim_seller)
        )

    @property
    def target_attainment_instalment(self) -> DataFrame:
        return self._get(
            "target_attainment_instalment",
            lambda: gold.target_attainment_instalment(self.fact_targets, self.contract_terms),
        )

    @property
    def target_attainment_cash(self) -> DataFrame:
        return self._get("target_attainment_cash", lambda: gold.target_attainment_cash(self.fact_targets))

    @property
    def cash_forecast_report(self) -> DataFrame:
        return self._get("cash_forecast_report", lambda: gold.cash_forecast_report(self.fact_cash_forecast))

    @property
    def processor_forecast_report(self) -> DataFrame:
        return self._get(
            "processor_forecast_report",
            lambda: gold.processor_forecast_report(self.fact_processor_forecast, self.settings),
        )
