"""Every job with a DuckDB statement returns the same rows, on clean and odd tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_matches_sql
from postpulse.plans import hashtags, ingest, labels, model, spread, storage, trends

CASES = [
    (ingest.discover_files, ingest.DISCOVER_FILES_SQL),
    (ingest.read_skipping_corrupt, ingest.READ_SKIPPING_CORRUPT_SQL),
    (ingest.archive_records, ingest.ARCHIVE_RECORDS_SQL),
    (ingest.project_post_fields, ingest.PROJECT_POST_FIELDS_SQL),
    (ingest.drop_short_records, ingest.DROP_SHORT_RECORDS_SQL),
    (ingest.filter_languages, ingest.FILTER_LANGUAGES_SQL),
    (ingest.validate_ids, ingest.VALIDATE_IDS_SQL),
    (ingest.coerce_counts, ingest.COERCE_COUNTS_SQL),
    (ingest.drop_empty_text, ingest.DROP_EMPTY_TEXT_SQL),
    (ingest.drop_null_text, ingest.DROP_NULL_TEXT_SQL),
    (ingest.scan_posts, ingest.SCAN_POSTS_SQL),
    (ingest.ingest_posts, ingest.INGEST_POSTS_SQL),
    (ingest.ingest_rejects, ingest.INGEST_REJECTS_SQL),
    (ingest.ingest_file_report, ingest.INGEST_FILE_REPORT_SQL),
    (ingest.upsert_latest_posts, ingest.UPSERT_LATEST_POSTS_SQL),
    (ingest.dedupe_exact_records, ingest.DEDUPE_EXACT_RECORDS_SQL),
    (ingest.preview_posts, ingest.PREVIEW_POSTS_SQL),
    (ingest.row_count, ingest.ROW_COUNT_SQL),
    (ingest.language_distribution, ingest.LANGUAGE_DISTRIBUTION_SQL),
    (ingest.fold_case, ingest.FOLD_CASE_SQL),
    (ingest.strip_urls, ingest.STRIP_URLS_SQL),
    (ingest.strip_mentions, ingest.STRIP_MENTIONS_SQL),
    (ingest.keep_scripts, ingest.KEEP_SCRIPTS_SQL),
    (ingest.collapse_whitespace, ingest.COLLAPSE_WHITESPACE_SQL),
    (ingest.clean_text, ingest.CLEAN_TEXT_SQL),
    (labels.label_sentiment, labels.LABEL_SENTIMENT_SQL),
    (labels.label_sentiment_whole_words, labels.LABEL_SENTIMENT_WHOLE_WORDS_SQL),
    (labels.normalize_location, labels.NORMALIZE_LOCATION_SQL),
    (labels.known_countries, labels.KNOWN_COUNTRIES_SQL),
    (labels.post_dates, labels.POST_DATES_SQL),
    (labels.date_labels, labels.DATE_LABELS_SQL),
    (labels.rule_term_hits, labels.RULE_TERM_HITS_SQL),
    (labels.rule_overlap, labels.RULE_OVERLAP_SQL),
    (trends.daily_sentiment, trends.DAILY_SENTIMENT_SQL),
    (trends.daily_sentiment_pivot, trends.DAILY_SENTIMENT_PIVOT_SQL),
    (trends.country_sentiment, trends.COUNTRY_SENTIMENT_SQL),
    (trends.country_sentiment_pivot, trends.COUNTRY_SENTIMENT_PIVOT_SQL),
    (trends.rank_countries, trends.RANK_COUNTRIES_SQL),
    (trends.country_daily_sentiment, trends.COUNTRY_DAILY_SENTIMENT_SQL),
    (trends.language_sentiment_share, trends.LANGUAGE_SENTIMENT_SHARE_SQL),
    (trends.engagement_by_sentiment, trends.ENGAGEMENT_BY_SENTIMENT_SQL),
    (trends.daily_engagement, trends.DAILY_ENGAGEMENT_SQL),
    (trends.spike_threshold, trends.SPIKE_THRESHOLD_SQL),
    (trends.detect_spikes, trends.DETECT_SPIKES_SQL),
    (trends.top_spikes, trends.TOP_SPIKES_SQL),
    (trends.chronological_daily_series, trends.CHRONOLOGICAL_DAILY_SERIES_SQL),
    (trends.daily_like_spikes, trends.DAILY_LIKE_SPIKES_SQL),
    (trends.late_arrival_profile, trends.LATE_ARRIVAL_PROFILE_SQL),
    (trends.author_activity, trends.AUTHOR_ACTIVITY_SQL),
    (trends.language_daily_volume, trends.LANGUAGE_DAILY_VOLUME_SQL),
    (trends.late_archive_report, trends.LATE_ARCHIVE_REPORT_SQL),
    (trends.country_engagement_spikes, trends.COUNTRY_ENGAGEMENT_SPIKES_SQL),
    (trends.discussion_bursts, trends.DISCUSSION_BURSTS_SQL),
    (spread.message_spread, spread.MESSAGE_SPREAD_SQL),
    (spread.repost_growth, spread.REPOST_GROWTH_SQL),
    (hashtags.hashtag_pair_trend, hashtags.HASHTAG_PAIR_TREND_SQL),
    (hashtags.hashtag_country_share, hashtags.HASHTAG_COUNTRY_SHARE_SQL),
    (hashtags.extract_hashtags, hashtags.EXTRACT_HASHTAGS_SQL),
    (hashtags.filter_hashtags, hashtags.FILTER_HASHTAGS_SQL),
    (hashtags.display_hashtag, hashtags.DISPLAY_HASHTAG_SQL),
    (hashtags.hashtag_counts, hashtags.HASHTAG_COUNTS_SQL),
    (hashtags.top_hashtags, hashtags.TOP_HASHTAGS_SQL),
    (hashtags.restrict_to_top_hashtags, hashtags.RESTRICT_TO_TOP_HASHTAGS_SQL),
    (hashtags.hashtag_sentiment, hashtags.HASHTAG_SENTIMENT_SQL),
    (hashtags.hashtag_daily_trend, hashtags.HASHTAG_DAILY_TREND_SQL),
    (hashtags.spike_day_top_hashtags, hashtags.SPIKE_DAY_TOP_HASHTAGS_SQL),
    (model.tokenize, model.TOKENIZE_SQL),
    (model.build_vocabulary, model.BUILD_VOCABULARY_SQL),
    (model.vectorize, model.VECTORIZE_SQL),
    (model.tfidf_features, model.TFIDF_FEATURES_SQL),
    (model.index_labels, model.INDEX_LABELS_SQL),
    (storage.storage_footprint, storage.STORAGE_FOOTPRINT_SQL),
    (storage.storage_audit, storage.STORAGE_AUDIT_SQL),
    (storage.storage_reduction, storage.STORAGE_REDUCTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert_matches_sql(job(spark, root), sql, root)

