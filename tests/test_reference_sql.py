"""Every job that SQL can state is compared with its reference SQL run in DuckDB.

The two datasets are the smallest scale and the dirty copy (nulls, repeated rows,
repeated keys, malformed headers).
"""

from __future__ import annotations

import pytest

from brokerlens.plans import backtests, backtests_sql, comparisons, comparisons_sql, filters, filters_sql, ledger, ledger_sql
from brokerlens.plans import payouts, payouts_sql, reports
from brokerlens.streaming import backtests as stream_bt
from brokerlens.streaming import ledger_trend, workbooks as stream_wb
from compare import diff_rows
from conftest import data_dir, duck_views

JOBS = {
    "advisor_scorecard": (ledger.advisor_scorecard, ledger_sql.ADVISOR_SCORECARD_SQL),
    "advisor_kpis": (ledger.advisor_kpis, ledger_sql.ADVISOR_KPIS_SQL),
    "advisor_monthly": (ledger.advisor_monthly, ledger_sql.ADVISOR_MONTHLY_SQL),
    "advisor_categories": (ledger.advisor_categories, ledger_sql.ADVISOR_CATEGORIES_SQL),
    "category_share": (ledger.category_share, ledger_sql.CATEGORY_SHARE_SQL),
    "advisor_category_share": (ledger.advisor_category_share, ledger_sql.ADVISOR_CATEGORY_SHARE_SQL),
    "largest_transactions": (ledger.largest_transactions, ledger_sql.LARGEST_TRANSACTIONS_SQL),
    "advisor_vs_company": (ledger.advisor_vs_company, ledger_sql.ADVISOR_VS_COMPANY_SQL),
    "advisor_statement_rows": (ledger.advisor_statement_rows, ledger_sql.ADVISOR_STATEMENT_ROWS_SQL),
    "advisor_comparison": (ledger.advisor_comparison, ledger_sql.ADVISOR_COMPARISON_SQL),
    "comparison_by_measure": (ledger.comparison_by_measure, ledger_sql.COMPARISON_BY_MEASURE_SQL),
    "yearly_advisor_ranking": (ledger.yearly_advisor_ranking, ledger_sql.YEARLY_ADVISOR_RANKING_SQL),
    "duplicate_payouts": (ledger.duplicate_payouts, ledger_sql.DUPLICATE_PAYOUTS_SQL),
    "payout_reconciliation": (comparisons.payout_reconciliation, comparisons_sql.PAYOUT_RECONCILIATION_SQL),
    "ledger_preview": (comparisons.ledger_preview, comparisons_sql.LEDGER_PREVIEW_SQL),
    "payout_period_filter": (payouts.payout_period_filter, comparisons_sql.PAYOUT_PERIOD_FILTER_SQL),
    "executive_kpis": (ledger.executive_kpis, ledger_sql.EXECUTIVE_KPIS_SQL),
    "formatted_kpis": (ledger.formatted_kpis, ledger_sql.FORMATTED_KPIS_SQL),
    "ledger_overview": (ledger.ledger_overview, ledger_sql.LEDGER_OVERVIEW_SQL),
    "ledger_null_profile": (ledger.ledger_null_profile, ledger_sql.LEDGER_NULL_PROFILE_SQL),
    "load_ledger_extract": (ledger.load_ledger_extract, ledger_sql.LOAD_LEDGER_EXTRACT_SQL),
    "sorted_periods": (ledger.sorted_periods, ledger_sql.SORTED_PERIODS_SQL),
    "latest_period_rows": (ledger.latest_period_rows, ledger_sql.LATEST_PERIOD_ROWS_SQL),
    "summary_statistics": (ledger.summary_statistics, ledger_sql.SUMMARY_STATISTICS_SQL),
    "top_categories": (ledger.top_categories, ledger_sql.TOP_CATEGORIES_SQL),
    "top_advisors": (ledger.top_advisors, ledger_sql.TOP_ADVISORS_SQL),
    "top_advisor_rows": (ledger.top_advisor_rows, ledger_sql.TOP_ADVISOR_ROWS_SQL),
    "scorecard_overview": (ledger.scorecard_overview, ledger_sql.SCORECARD_OVERVIEW_SQL),
    "commission_histogram": (ledger.commission_histogram, ledger_sql.COMMISSION_HISTOGRAM_SQL),
    "performance_quadrants": (ledger.performance_quadrants, ledger_sql.PERFORMANCE_QUADRANTS_SQL),
    "scorecard_insights": (ledger.scorecard_insights, ledger_sql.SCORECARD_INSIGHTS_SQL),
    "normalized_scores": (ledger.normalized_scores, ledger_sql.NORMALIZED_SCORES_SQL),
    "ranked_scorecard": (ledger.ranked_scorecard, ledger_sql.RANKED_SCORECARD_SQL),
    "formatted_scorecard": (ledger.formatted_scorecard, ledger_sql.FORMATTED_SCORECARD_SQL),
    "period_totals": (ledger.period_totals, ledger_sql.PERIOD_TOTALS_SQL),
    "period_margin": (ledger.period_margin, ledger_sql.PERIOD_MARGIN_SQL),
    "monthly_trend": (ledger.monthly_trend, ledger_sql.MONTHLY_TREND_SQL),
    "period_growth": (ledger.period_growth, ledger_sql.PERIOD_GROWTH_SQL),
    "growth_statistics": (ledger.growth_statistics, ledger_sql.GROWTH_STATISTICS_SQL),
    "seasonal_profile": (ledger.seasonal_profile, ledger_sql.SEASONAL_PROFILE_SQL),
    "seasonal_insights": (ledger.seasonal_insights, ledger_sql.SEASONAL_INSIGHTS_SQL),
    "baseline_growth": (ledger.baseline_growth, ledger_sql.BASELINE_GROWTH_SQL),
    "baseline_growth_summary": (ledger.baseline_growth_summary, ledger_sql.BASELINE_GROWTH_SUMMARY_SQL),
    "growth_movers": (ledger.growth_movers, ledger_sql.GROWTH_MOVERS_SQL),
    "advisor_period_growth": (ledger.advisor_period_growth, ledger_sql.ADVISOR_PERIOD_GROWTH_SQL),
    "advisor_scorecard_report": (reports.advisor_scorecard_report, ledger_sql.ADVISOR_SCORECARD_REPORT_SQL),
    "advisor_statement_report": (reports.advisor_statement_report, ledger_sql.ADVISOR_STATEMENT_REPORT_SQL),
    "analytics_report": (reports.analytics_report, ledger_sql.ANALYTICS_REPORT_SQL),
    "distinct_filter_values": (filters.distinct_filter_values, filters_sql.DISTINCT_FILTER_VALUES_SQL),
    "load_backtest_logs": (backtests.load_backtest_logs, backtests_sql.LOAD_BACKTEST_LOGS_SQL),
    "backtest_load_report": (backtests.backtest_load_report, backtests_sql.BACKTEST_LOAD_REPORT_SQL),
    "trade_quality": (backtests.trade_quality, backtests_sql.TRADE_QUALITY_SQL),
    "trades_per_year": (backtests.trades_per_year, backtests_sql.TRADES_PER_YEAR_SQL),
    "equity_curve": (backtests.equity_curve, backtests_sql.EQUITY_CURVE_SQL),
    "drawdown": (backtests.drawdown, backtests_sql.DRAWDOWN_SQL),
    "portfolio_overview": (backtests.portfolio_overview, backtests_sql.PORTFOLIO_OVERVIEW_SQL),
    "drawdown_episodes": (backtests.drawdown_episodes, backtests_sql.DRAWDOWN_EPISODES_SQL),
    "trade_selection_overview": (backtests.trade_selection_overview, backtests_sql.TRADE_SELECTION_OVERVIEW_SQL),
    "portfolio_correlation": (backtests.portfolio_correlation, backtests_sql.PORTFOLIO_CORRELATION_SQL),
    "monthly_returns": (backtests.monthly_returns, backtests_sql.MONTHLY_RETURNS_SQL),
    "daily_summary": (backtests.daily_summary, backtests_sql.DAILY_SUMMARY_SQL),
    "daily_statistics": (backtests.daily_statistics, backtests_sql.DAILY_STATISTICS_SQL),
    "trade_log": (backtests.trade_log, backtests_sql.TRADE_LOG_SQL),
    "trade_statistics": (backtests.trade_statistics, backtests_sql.TRADE_STATISTICS_SQL),
    "risk_metrics": (backtests.risk_metrics, backtests_sql.RISK_METRICS_SQL),
    "direction_performance": (backtests.direction_performance, backtests_sql.DIRECTION_PERFORMANCE_SQL),
    "strategy_performance": (backtests.strategy_performance, backtests_sql.STRATEGY_PERFORMANCE_SQL),
    "strategy_leaders": (backtests.strategy_leaders, backtests_sql.STRATEGY_LEADERS_SQL),
    "asset_performance": (backtests.asset_performance, backtests_sql.ASSET_PERFORMANCE_SQL),
    "asset_month_performance": (backtests.asset_month_performance, backtests_sql.ASSET_MONTH_PERFORMANCE_SQL),
    "backtest_report": (reports.backtest_report, backtests_sql.BACKTEST_REPORT_SQL),
    "sheet_audit": (payouts.sheet_audit, payouts_sql.SHEET_AUDIT_SQL),
    "load_distributor_workbooks": (payouts.load_distributor_workbooks, payouts_sql.LOAD_DISTRIBUTOR_WORKBOOKS_SQL),
    "load_profit_workbooks": (payouts.load_profit_workbooks, payouts_sql.LOAD_PROFIT_WORKBOOKS_SQL),
    "convert_wide_extracts": (payouts.convert_wide_extracts, payouts_sql.CONVERT_WIDE_EXTRACTS_SQL),
    "convert_narrow_workbooks": (payouts.convert_narrow_workbooks, payouts_sql.CONVERT_NARROW_WORKBOOKS_SQL),
    "payout_kpis": (payouts.payout_kpis, payouts_sql.PAYOUT_KPIS_SQL),
    "advisor_payout_kpis": (payouts.advisor_payout_kpis, payouts_sql.ADVISOR_PAYOUT_KPIS_SQL),
    "advisor_distributor_pivot": (payouts.advisor_distributor_pivot, payouts_sql.ADVISOR_DISTRIBUTOR_PIVOT_SQL),
    "distributor_period_pivot": (payouts.distributor_period_pivot, payouts_sql.DISTRIBUTOR_PERIOD_PIVOT_SQL),
    "distributor_totals": (payouts.distributor_totals, payouts_sql.DISTRIBUTOR_TOTALS_SQL),
    "distributor_margin": (payouts.distributor_margin, payouts_sql.DISTRIBUTOR_MARGIN_SQL),
    "distributor_grand_total": (payouts.distributor_grand_total, payouts_sql.DISTRIBUTOR_GRAND_TOTAL_SQL),
    "profit_overview": (payouts.profit_overview, payouts_sql.PROFIT_OVERVIEW_SQL),
    "profit_by_period": (payouts.profit_by_period, payouts_sql.PROFIT_BY_PERIOD_SQL),
    "payout_summary_report": (payouts.payout_summary_report, payouts_sql.PAYOUT_SUMMARY_REPORT_SQL),
    "payout_statement_report": (payouts.payout_statement_report, payouts_sql.PAYOUT_STATEMENT_REPORT_SQL),
    "profit_report": (payouts.profit_report, payouts_sql.PROFIT_REPORT_SQL),
    "payout_by_period": (payouts.payout_by_period, payouts_sql.PAYOUT_BY_PERIOD_SQL),
    "top_payout_advisors": (payouts.top_payout_advisors, payouts_sql.TOP_PAYOUT_ADVISORS_SQL),
    "stream_ledger_trend": (ledger_trend.stream_ledger_trend, ledger_sql.STREAM_LEDGER_TREND_SQL),
    "stream_distributor_workbooks": (stream_wb.stream_distributor_workbooks,
                                     payouts_sql.STREAM_DISTRIBUTOR_WORKBOOKS_SQL),
    "stream_portfolio_overview": (stream_bt.stream_portfolio_overview, backtests_sql.STREAM_PORTFOLIO_OVERVIEW_SQL),
    "stream_daily_summary": (stream_bt.stream_daily_summary, backtests_sql.STREAM_DAILY_SUMMARY_SQL),
}

DATASETS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request):
    folder = data_dir(request.param)
    return folder, duck_views(folder)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    job, sql = JOBS[name]
    got = job(spark, folder)
    want = con.execute(sql)
    assert [d[0] for d in want.description] == got.columns
    problems = diff_rows([tuple(r) for r in got.collect()], want.fetchall())
    assert not problems, "\n".join(problems)
