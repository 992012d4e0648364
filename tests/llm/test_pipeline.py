"""End-to-end tests for the corpus pipeline, using synthetic documents."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from specsift.llm.pieces import decode_pieces
from specsift.llm.queries import load_piece_vocabulary
from specsift.sources.storage import write_scratch_table
from tests.comparison import collect_sorted
from tests.llm.corpus import (
    make_documents,
    make_toxic_text,
    make_edge_case_rows,
    make_prose,
)

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

# Documents 0 to 299 are labelled, and every fifth is toxic. The last two duplicate documents 1 and 2.
TEXTS = [make_prose(n) if n % 5 else make_toxic_text(n) for n in range(1_000, 1_300)]
TEXTS += [TEXTS[1].replace("a", "A"), TEXTS[2].replace(" ", "\n")]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    doc_ids = list(range(len(TEXTS)))
    sources = ["rare" if 10 <= n < 20 else "web" for n in doc_ids]
    tables = {
        "documents": {"doc_id": doc_ids, "text": TEXTS, "source": sources},
        "labels": {
            "doc_id": doc_ids[:300],
            "toxic": [int(n % 5 == 0) for n in range(300)],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_pipeline_filters_deduplicates_mixes_and_tokenizes(spark, data_dir):
    decoded_rows = collect_sorted(
        decode_pieces(corpus_pipeline.run(spark, data_dir), load_piece_vocabulary())
    )
    assert all(text == TEXTS[doc_id] for doc_id, text in decoded_rows)
    doc_ids = [doc_id for doc_id, _ in decoded_rows]
    assert not {1, 301, *range(0, 300, 5)} & set(doc_ids)
    assert [doc_ids.count(rare_doc_id) for rare_doc_id in (11, 12, 13, 14)] == [3] * 4
    assert len(doc_ids) == pytest.approx(240, abs=12)


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, data_dir):
    df = input_df = make_documents(
        spark, [*make_edge_case_rows(), (20, make_toxic_text(7))]
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_df.dtypes
        df = write_scratch_table(stage(spark, df, data_dir))
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted(df.select("doc_id"))
        ]
    deduplicated_ids = [None, 2, 5, 6, 7, 9, 11, 12, 12]
    assert ids_by_stage == {
        "toxicity": [None, None, -5, *range(1, 11), 11, 11, 11, 12, 12],
        "exact_dedup": [None, 2, 3, 5, 6, 7, 9, 10, 11, 12, 12],
        "simhash_near_dedup": deduplicated_ids,
        "mix_sources": deduplicated_ids,
        "sentencepiece": deduplicated_ids,
    }


def test_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_documents(spark, []), data_dir).collect() == []
