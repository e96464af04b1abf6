"""NumPy and Arrow kernels for the topic model, run inside a task on one block of term occurrences.

A block's members are its distinct documents followed by its distinct terms. Each occurrence
references its document and term by member index (``slot``).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SKETCH_WIDTH = 256
BLOCK_SCHEMA = (
    "block int, members array<struct<channel_name: string, local_date: date, uses: bigint, term: string>>, "
    "document_slots binary, term_slots binary, weights binary"
)
CELL_SCHEMA = "channel_name string, local_date date, cells array<struct<axis: bigint, value: double>>"
SKETCH_SCHEMA = "channel_name string, local_date date, sketch array<double>"


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack one block's ``(block, channel_name, local_date, term, weight)`` occurrences into a single row."""
    batches = list(batches)
    if not batches:
        return
    occurrences = pa.Table.from_batches(batches)
    documents, document_slots = _factorize_keys(
        occurrences.select(["channel_name", "local_date"])
    )
    terms, term_slots = _factorize_keys(occurrences.select(["term"]))
    members = (
        pa.concat_tables([documents, terms], promote_options="default")
        .to_struct_array()
        .combine_chunks()
    )
    yield pa.RecordBatch.from_pydict(
        {
            "block": pa.array([occurrences["block"][0].as_py()], pa.int32()),
            "members": pa.ListArray.from_arrays([0, len(members)], members),
            "document_slots": [document_slots.tobytes()],
            "term_slots": [(term_slots + len(documents)).tobytes()],
            "weights": [occurrences["weight"].to_numpy().tobytes()],
        }
    )


def project(block: pa.Table, members: pa.Table) -> pa.Table:
    """Compute each document's sparse projection (``cells``) by summing occurrence weights per term ``axis``."""
    members = members.sort_by("slot")
    doc_idx, term_idx, weights = _unpack_occurrences(block, members)
    cell_idx = (
        doc_idx.astype(np.int64) * SKETCH_WIDTH + members["axis"].to_numpy()[term_idx]
    )
    unique_cells, cell_idx = np.unique(cell_idx, return_inverse=True)
    cells = pa.StructArray.from_arrays(
        [unique_cells % SKETCH_WIDTH, np.bincount(cell_idx, weights)], ["axis", "value"]
    )
    documents = members.select(["channel_name", "local_date"]).slice(
        0, doc_idx.max() + 1
    )
    offsets = np.searchsorted(
        unique_cells, np.arange(len(documents) + 1) * SKETCH_WIDTH
    )
    return documents.append_column("cells", pa.ListArray.from_arrays(offsets, cells))


def densify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each row's sparse ``cells`` with a dense ``sketch`` vector, summing values that share an axis."""
    for batch in batches:
        axis, value = (field.to_numpy() for field in batch["cells"].flatten().flatten())
        sketches = np.zeros((len(batch), SKETCH_WIDTH))
        np.add.at(
            sketches, (batch["cells"].value_parent_indices().to_numpy(), axis), value
        )
        yield batch.drop_columns("cells").append_column(
            "sketch", _to_list_array(sketches)
        )


def update_block_topic_weights(
    block: pa.Table, members: pa.Table, topic_totals: list[float]
) -> pa.Table:
    """Run one EM step on a block and return the members with updated topic weights (``parts``).

    Each occurrence's weight is split across topics, then summed per member. A topic's share is
    proportional to its document weight times its term weight, divided by its entry in ``topic_totals``.
    """
    members = members.sort_by("slot")
    doc_idx, term_idx, weights = _unpack_occurrences(block, members)
    topic_weights = (
        members["parts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(topic_totals))
        .T.copy()
    )

    def iter_scores() -> Iterator[np.ndarray]:
        return (
            row[doc_idx] * row[term_idx] / total
            for row, total in zip(topic_weights, topic_totals)
        )

    scale = weights / sum(iter_scores())
    sums = [
        sum(
            np.bincount(idx, scale * scores, len(members))
            for idx in (doc_idx, term_idx)
        )
        for scores in iter_scores()
    ]
    return members.drop_columns("parts").append_column(
        "parts", _to_list_array(np.column_stack(sums))
    )


def _unpack_occurrences(
    block: pa.Table, members: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each occurrence's document index, term index and weight, scaled by the term's IDF factor (``telling``)."""
    doc_idx, term_idx = (
        np.frombuffer(block[name][0].as_py(), np.int32)
        for name in ("document_slots", "term_slots")
    )
    return (
        doc_idx,
        term_idx,
        np.frombuffer(block["weights"][0].as_py())
        * members["telling"].to_numpy()[term_idx],
    )


def _factorize_keys(keys: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the distinct rows of ``keys`` with their counts (``uses``), and each input row's index into them."""
    codes = np.zeros(len(keys), np.int64)
    for column in keys.columns:
        encoded = column.combine_chunks().dictionary_encode()
        codes = codes * len(encoded.dictionary) + encoded.indices.to_numpy()
    _, first_idx, inverse, counts = np.unique(
        codes, return_index=True, return_inverse=True, return_counts=True
    )
    return keys.take(first_idx).append_column("uses", pa.array(counts)), inverse.astype(
        np.int32
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
