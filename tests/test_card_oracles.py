"""Every card job against its reference SQL, on sf0.01 and on the odd tables
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from debitflow.plans import card_mart as CM
from debitflow.plans import card_quality as CQ
from oracle import assert_same_rows

CASES = {
    "card_mart_daily": (CM.card_mart_daily, CM.CARD_MART_DAILY_SQL),
    "card_mart_backfill": (CM.card_mart_backfill, CM.CARD_MART_BACKFILL_SQL),
    "card_mart_legacy_amounts": (CM.card_mart_legacy_amounts, CM.CARD_MART_LEGACY_SQL),
    "join_audit": (CM.join_audit, CM.JOIN_AUDIT_SQL),
    "mart_card_multiplicity": (CM.mart_card_multiplicity, CM.MART_CARD_MULTIPLICITY_SQL),
    "card_daily_activity": (CQ.card_daily_activity, CQ.CARD_DAILY_ACTIVITY_SQL),
    "first_transaction_ties": (CQ.first_transaction_ties, CQ.FIRST_TRANSACTION_TIES_SQL),
    "top_tied_cards": (CQ.top_tied_cards, CQ.TOP_TIED_CARDS_SQL),
    "card_history_lookup": (CQ.card_history_lookup, CQ.CARD_HISTORY_LOOKUP_SQL),
    "attach_first_time": (CQ.attach_first_time, CQ.ATTACH_FIRST_TIME_SQL),
    "validate_card_transactions": (CQ.validate_card_transactions, CQ.VALIDATE_CARD_TRANSACTIONS_SQL),
    "validate_card_statuses": (CQ.validate_card_statuses, CQ.VALIDATE_CARD_STATUSES_SQL),
    "validate_card_orders": (CQ.validate_card_orders, CQ.VALIDATE_CARD_ORDERS_SQL),
    "late_arrivals": (CQ.late_arrivals, CQ.LATE_ARRIVALS_SQL),
    "extract_quality_daily": (CQ.extract_quality_daily, CQ.EXTRACT_QUALITY_DAILY_SQL),
    "issuance_conflicts": (CQ.issuance_conflicts, CQ.ISSUANCE_CONFLICTS_SQL),
    "orphan_transactions": (CQ.orphan_transactions, CQ.ORPHAN_TRANSACTIONS_SQL),
    "applications_without_activity": (CQ.applications_without_activity, CQ.APPLICATIONS_WITHOUT_ACTIVITY_SQL),
    "amount_mode_diff": (CQ.amount_mode_diff, CQ.AMOUNT_MODE_DIFF_SQL),
    "card_funnel_daily": (CQ.card_funnel_daily, CQ.CARD_FUNNEL_DAILY_SQL),
    "pseudonymize_statuses": (CQ.pseudonymize_statuses, CQ.PSEUDONYMIZE_STATUSES_SQL),
    "dominant_cards_daily": (CQ.dominant_cards_daily, CQ.DOMINANT_CARDS_DAILY_SQL),
    "repeat_applications": (CQ.repeat_applications, CQ.REPEAT_APPLICATIONS_SQL),
    "late_file_impact": (CQ.late_file_impact, CQ.LATE_FILE_IMPACT_SQL),
    "published_mart_diff": (CQ.published_mart_diff, CQ.PUBLISHED_MART_DIFF_SQL),
    "landing_page_conversion": (CQ.landing_page_conversion, CQ.LANDING_PAGE_CONVERSION_SQL),
    "mart_month_summary": (CQ.mart_month_summary, CQ.MART_MONTH_SUMMARY_SQL),
    "mart_daily_trend": (CQ.mart_daily_trend, CQ.MART_DAILY_TREND_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    data_dir = str(data_root / folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)
