"""Reference DuckDB queries for every job with an exact result, keyed by job name."""

from aislewise.plans import (
    baskets_sql,
    content_sql,
    layout_sql,
    mining_sql,
    offers_sql,
    preparation_sql,
    reports_sql,
    streams_sql,
)

STATEMENTS = {
    "infer_purchase_schema": preparation_sql.INFERRED_SCHEMA,
    "parse_purchase_dates": preparation_sql.PARSED_DATES,
    "import_purchase_exports": preparation_sql.IMPORTED_EXPORTS,
    "rows_with_nulls": preparation_sql.ROWS_WITH_NULLS,
    "purchase_quality_profile": preparation_sql.QUALITY_PROFILE,
    "resent_files": preparation_sql.RESENT_FILES,
    "categorized_purchases": preparation_sql.CATEGORIZED_PURCHASES,
    "uncategorized_items": preparation_sql.UNCATEGORIZED_ITEMS,
    "purchase_calendar": preparation_sql.PURCHASE_CALENDAR,
    "promotion_backfill": preparation_sql.PROMOTED_HISTORY,
    "custom_promotion_labels": preparation_sql.CUSTOM_PROMOTION_LABELS,
    "item_counts": reports_sql.ITEM_COUNTS,
    "top_items": reports_sql.TOP_ITEMS,
    "category_counts": reports_sql.CATEGORY_COUNTS,
    "monthly_counts": reports_sql.MONTHLY_COUNTS,
    "purchases_by_month": reports_sql.PURCHASES_BY_MONTH,
    "item_month_counts": reports_sql.ITEM_MONTH_COUNTS,
    "top_item_trend": reports_sql.TOP_ITEM_TREND,
    "monthly_sales_trend": reports_sql.MONTHLY_SALES_TREND,
    "season_item_counts": reports_sql.SEASON_ITEM_COUNTS,
    "season_item_pivot": reports_sql.SEASON_ITEM_LISTS,
    "season_share": reports_sql.SEASON_SHARE,
    "season_category_counts": reports_sql.SEASON_CATEGORY_COUNTS,
    "season_category_top_items": reports_sql.SEASON_CATEGORY_TOP_ITEMS,
    "item_seasonality": reports_sql.ITEM_SEASONALITY,
    "promotion_season_category_totals": reports_sql.PROMOTION_TOTALS,
    "promotion_uplift": reports_sql.PROMOTION_UPLIFT,
    "visit_baskets": baskets_sql.VISIT_BASKETS,
    "member_baskets": baskets_sql.MEMBER_BASKETS,
    "member_histories": baskets_sql.MEMBER_HISTORIES,
    "top_basket_items": baskets_sql.TOP_BASKET_ITEMS,
    "item_pair_counts": baskets_sql.ITEM_PAIR_COUNTS,
    "top_item_pairs": baskets_sql.TOP_ITEM_PAIRS,
    "shared_cards": baskets_sql.SHARED_CARDS,
    "item_repurchase_intervals": baskets_sql.REPURCHASE_INTERVALS,
    "member_cohort_retention": baskets_sql.COHORT_RETENTION,
    "item_companions": baskets_sql.ITEM_COMPANIONS,
    "visit_association_rules": mining_sql.VISIT_RULES,
    "visit_frequent_itemsets": mining_sql.VISIT_ITEMSETS,
    "member_frequent_itemsets": mining_sql.MEMBER_ITEMSETS,
    "maximal_itemsets": mining_sql.MAXIMAL_ITEMSETS,
    "rule_recommendations": mining_sql.RULE_RECOMMENDATIONS,
    "rule_summary": mining_sql.RULE_SUMMARY,
    "rule_threshold_sweep": mining_sql.THRESHOLD_SWEEP,
    "category_association_rules": mining_sql.CATEGORY_RULES,
    "seasonal_association_rules": mining_sql.SEASONAL_RULES,
    "significant_visit_rules": mining_sql.SIGNIFICANT_RULES,
    "order_association_rules": mining_sql.ORDER_RULES,
    "rule_monthly_tracking": mining_sql.MONTHLY_RULE_STRENGTH,
    "rule_drift": mining_sql.RULE_DRIFT,
    "purchase_sequences": mining_sql.PURCHASE_SEQUENCES,
    "item_tokens": content_sql.ITEM_TOKENS,
    "item_term_frequencies": content_sql.TERM_FREQUENCIES,
    "item_tfidf": content_sql.TFIDF_WEIGHTS,
    "dense_features": content_sql.DENSE_FEATURES,
    "item_similarity": content_sql.ITEM_SIMILARITY,
    "item_similarity_first_slot": content_sql.FIRST_SLOT_SIMILARITY,
    "item_nearest_neighbors": content_sql.NEAREST_NEIGHBORS,
    "recommend_items": content_sql.CART_RECOMMENDATIONS,
    "recommend_items_with_repeats": content_sql.CART_RECOMMENDATIONS_WITH_REPEATS,
    "recommend_items_first_slot": content_sql.FIRST_SLOT_RECOMMENDATIONS,
    "member_content_recommendations": content_sql.MEMBER_RECOMMENDATIONS,
    "member_rule_predictions": offers_sql.MEMBER_PREDICTIONS,
    "cart_rule_recommendations": offers_sql.CART_OFFERS,
    "recommender_backtest": offers_sql.BACKTEST,
    "priority_itemsets": layout_sql.PRIORITY_ITEMSETS,
    "priority_placement": layout_sql.PRIORITY_PLACEMENT,
    "layout_suggestions": layout_sql.LAYOUT_SUGGESTIONS,
    "section_items": layout_sql.SECTION_ITEMS,
    "section_demand": layout_sql.SECTION_DEMAND,
    "layout_pair_coverage": layout_sql.PAIR_COVERAGE,
    "item_affinity_groups": layout_sql.AFFINITY_GROUPS,
    "promotion_sink_schema_merge": streams_sql.WIDENED_PURCHASES,
    "stream_feed_audit": streams_sql.FEED_AUDIT,
    "stream_item_month_upsert": streams_sql.MERGED_ITEM_MONTH_COUNTS,
    "stream_daily_promotion_counts": streams_sql.DAILY_PROMOTION_COUNTS,
    "stream_trending_items": streams_sql.TRENDING_ITEMS,
    "stream_visit_baskets": streams_sql.ON_TIME_VISIT_BASKETS,
    "stream_member_basket_upsert": streams_sql.MERGED_MEMBER_BASKETS,
    "stream_visit_pair_counts": streams_sql.FEED_PAIR_COUNTS,
    "stream_rule_offers": streams_sql.OFFERED_LINES,
    "stream_rule_refresh": streams_sql.REFRESHED_RULES,
}
