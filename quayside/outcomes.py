"""Reject reasons and load outcomes for delivered records."""

MALFORMED = "MALFORMED"
NULL_VALUE = "NULL_VALUE"
BAD_TYPE = "BAD_TYPE"
TOO_LONG = "TOO_LONG"
DUPLICATE = "DUPLICATE"
ORPHAN = "ORPHAN"
KEY_CONFLICT = "KEY_CONFLICT"

# A rejected record gets the first reason that applies. The first four come from row-level checks.
RECORD_DEFECTS = (MALFORMED, NULL_VALUE, BAD_TYPE, TOO_LONG)
DEFECTS = (*RECORD_DEFECTS, DUPLICATE, ORPHAN, KEY_CONFLICT)

NEW = "NEW"
CHANGED = "CHANGED"
UNCHANGED = "UNCHANGED"

# Skipped by a catch-up load because a later batch contains the same key.
SUPERSEDED = "SUPERSEDED"
