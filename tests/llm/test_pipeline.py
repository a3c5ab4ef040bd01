"""End-to-end tests for the corpus pipeline."""

import zlib

import numpy as np

import corpus_pipeline
from creditloom.llm import jobs
from creditloom.llm.vocabularies import TOKEN_ID_DTYPE
from creditloom.storage.scratch import materialize
from tests.llm.corpora import reference_token_ids, read_corpus_rows
from tests.support import collect_sorted_rows


def shingles(text):
    words = text.split()
    return set(zip(*(words[start:] for start in range(5))))


def test_packs_clean_documents_in_full_and_drops_low_quality_and_duplicates(
    spark, sample_corpus
):
    pieces = collect_sorted_rows(corpus_pipeline.run(spark, sample_corpus))
    texts = dict(read_corpus_rows(sample_corpus, "documents", "doc_id", "text"))
    packed_doc_tokens = {
        doc_id: np.array(reference_token_ids(texts[doc_id], 1), TOKEN_ID_DTYPE)
        for doc_id, *_ in pieces
    }
    for doc_id, start, length, checksum, *_ in pieces:
        assert checksum == zlib.crc32(packed_doc_tokens[doc_id][start : start + length])
    assert sum(piece[2] for piece in pieces) == sum(
        map(len, packed_doc_tokens.values())
    )

    shingle_sets = {
        doc_id: set(map(hash, shingles(text))) for doc_id, text in texts.items()
    }

    def max_jaccard_similarity(doc_id, candidate_ids):
        doc_shingles = shingle_sets[doc_id]
        overlaps = {
            other_id: len(doc_shingles & shingle_sets[other_id])
            for other_id in candidate_ids
            if other_id != doc_id
        }
        return max(
            count / (len(doc_shingles) + len(shingle_sets[other_id]) - count)
            for other_id, count in overlaps.items()
        )

    assert all(
        max_jaccard_similarity(doc_id, packed_doc_tokens) < 0.8
        for doc_id in packed_doc_tokens
    )
    for doc_id, is_good in read_corpus_rows(
        sample_corpus, "labels", "doc_id", "quality"
    ):
        if not is_good or len(texts[doc_id].split()) < 50:
            assert doc_id not in packed_doc_tokens
        elif doc_id not in packed_doc_tokens:
            assert max_jaccard_similarity(doc_id, texts) > 0.4


def test_every_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_corpus, odd_docs, no_docs
):
    for docs_df, expected_ids in [(odd_docs, [5, 2**62, None]), (no_docs, [])]:
        *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
        for _, stage in filter_stages:
            docs_df = materialize(stage(spark, docs_df, sample_corpus))
            assert docs_df.columns == odd_docs.columns
        pieces_df = packing_stage(spark, docs_df, sample_corpus)
        assert pieces_df.columns == jobs.build_packing_plan(no_docs).columns
        assert [
            piece[0] for piece in collect_sorted_rows(pieces_df) if piece[1] == 0
        ] == expected_ids
