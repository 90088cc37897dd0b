"""Every job with an exact result, against SQL or against the brute-force version."""

from __future__ import annotations

from functools import partial

import duckdb
import pytest

from shelfpress.plans import collect_steps
from shelfpress.schemas import INPUT_TABLE_SCHEMAS
from shelfpress.session import run_concurrently
from shelfpress.statements import sql_statements
from tests.awkward import STRICT_JSON_SITE
from tests.helpers import assert_same_rows, job_named, get_jobs

STATEMENTS = sql_statements()

BRUTE_FORCE_JOBS = get_jobs("""
    collect_html_catalog collect_json_catalog collect_all_sites collect_from_index replay_collection_as_of
    listing_links search_hits discovered_counts product_page_fields product_page_tabs recover_missing_articles
    product_details gallery_fallback refresh_categories catalog_changes reject_summary fetch_backlog
    import_catalog_files audit_catalog_files upsert_article_master republish_changed_documents outline_web_pages
    build_translation_table translation_backlog retranslate_stored_products translation_block_spells
    suggest_near_translations selector_drift hit_schema_profile listing_churn follow_listing_pagination
    crawl_depth page_link_rank product_identity_groups stream_product_pages stream_new_links
    stream_translation_table search_hits_scan article_fallback extract_links extract_gallery extract_translation
    follow_links product_projection translate_fields require_photos reject_rows union_sites csv_read_html_source
    csv_read_json_source photos_decode category_overwrite chunk_collect publish_stored_products resolve_relative_links
    assortment_history trace_product_sources
    """)


@pytest.fixture(scope="module")
def database(data_dir):
    connection = duckdb.connect()
    for name in INPUT_TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet/*.parquet'"
        )
    return connection


@pytest.mark.parametrize("job", [job_named(name) for name in STATEMENTS])
def test_job_equals_its_sql(job, result_of, database):
    def comparable(rows):
        return [row for row in rows if row.get("site") != STRICT_JSON_SITE]

    relation = database.sql(STATEMENTS[job.__name__])
    expected = comparable(
        dict(zip(relation.columns, row)) for row in relation.fetchall()
    )
    assert expected
    assert_same_rows(comparable(result_of(job)), expected)


@pytest.mark.parametrize("job", BRUTE_FORCE_JOBS)
def test_job_equals_brute_force(job, result_of, brute_force):
    expected = getattr(brute_force, job.__name__)()
    assert expected
    assert_same_rows(result_of(job), expected)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (collect_steps.extract_title, ["title"]),
        (collect_steps.extract_subtitle, ["subtitle"]),
        (collect_steps.extract_details, ["more_details"]),
        (collect_steps.extract_materials, ["materials"]),
        (collect_steps.extract_article, ["article"]),
        (collect_steps.extract_photos, ["photos", "photo_src_missing"]),
    ],
)
def test_a_field_read_alone_is_the_same(job, columns, result_of, brute_force):
    assert_same_rows(result_of(job), brute_force.page_columns(*columns))


def test_enriched_hits_carry_the_texts_of_the_collected_products(
    result_of, brute_force
):
    enriched = {
        (row["site"], row["category"], row["item_pos"]): row
        for row in result_of(collect_steps.enrich_details)
    }
    outcomes = brute_force.collect_json_catalog()
    assert len(enriched) == len(outcomes)
    for outcome in outcomes:
        row = enriched[outcome["site"], outcome["category"], outcome["item_pos"]]
        addressed = None not in (row["primary_url"], row["fallback_url"])
        assert addressed == (outcome["reason"] not in ("key_missing", "detail_missing"))
        if outcome["reason"] is None:
            assert all(
                row[name] == outcome[name] for name in row.keys() & outcome.keys()
            )


def test_jobs_that_loop_learn_or_read_back_cope_with_empty_tables(spark, crawl):
    chosen = get_jobs("""
        collect_and_publish publish_capped_documents document_write csv_write upsert_article_master
        follow_listing_pagination crawl_depth page_link_rank product_identity_groups suggest_near_translations
        predict_namespace detect_soft_error_pages cluster_catalog_sections stream_crawl_sessions
        assortment_history trace_product_sources deliver_catalog_folder verify_catalog_handover withdraw_shop
        draft_missing_translations
        """)
    data_dir = crawl.write()
    assert all(
        result.isEmpty()
        for result in run_concurrently(
            spark, *(partial(job, spark, data_dir) for job in chosen)
        )
    )
