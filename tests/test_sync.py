"""Tests for merging synced changes into the stored notes."""

from datetime import timedelta

import pytest

from daybook import schemas
from daybook.jobs import notes
from tests.support import SAVED_AT, frame, make_notes_df, rows


def make_change(change_id, path, offset_hours, text):
    return change_id, 1, path, SAVED_AT + timedelta(hours=offset_hours), text, SAVED_AT


CHANGE_BATCHES = [
    [
        make_change(1, "deleted", 1, "stale"),
        make_change(2, "tied", 0, "lesser"),
        make_change(3, "returns", 1, None),
    ],
    [
        make_change(4, "deleted", 2, None),
        make_change(5, "tied", 0, "greater"),
        make_change(6, "never was", 1, None),
    ],
    [
        make_change(7, "returns", 2, "again"),
        make_change(8, "kept", -1, None),
        make_change(9, "new", -9, ""),
    ],
]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1, 0)])
def test_merge_keeps_latest_version_regardless_of_batch_order(spark, warehouse, order):
    initial_notes = dict.fromkeys(
        ["deleted", "tied", "returns", "kept", "untouched"], "stored"
    )
    warehouse.table("journal_notes").replace(make_notes_df(spark, initial_notes))
    for batch_index in order:
        notes.merge_changes(
            warehouse, frame(spark, CHANGE_BATCHES[batch_index], schemas.NOTE_CHANGES)
        )
    assert rows(
        notes.stored_notes(warehouse), "note_path", "note_text", "change_id"
    ) == [
        ("kept", "stored", None),
        ("new", "", 9),
        ("returns", "again", 7),
        ("tied", "greater", 5),
        ("untouched", "stored", None),
    ]


def test_stored_notes_raises_when_table_is_missing(warehouse):
    with pytest.raises(FileNotFoundError):
        notes.stored_notes(warehouse)
