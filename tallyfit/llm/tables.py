"""Table definitions and schemas for the text datasets."""

from tallyfit.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
EMBEDDINGS = Table("embeddings", {"vec_id": "bigint", "embedding": "array<float>"})
