"""Code lists of the monitored databases.

These values must match what the databases report, so they are spelled out
here as the databases document them.
"""

from __future__ import annotations

# Buffer block classes by class number (the ``p3`` of buffer busy waits).
BLOCK_CLASSES = {
    1: "data block",
    2: "sort block",
    3: "save undo block",
    4: "segment header",
    5: "save undo header",
    6: "free list",
    7: "extent map",
    8: "1st level bmb",
    9: "2nd level bmb",
    10: "3rd level bmb",
    11: "bitmap block",
    12: "bitmap index block",
    13: "file header block",
    14: "unspecified",
    15: "system undo header",
    16: "system undo block",
    17: "undo header",
    18: "undo block",
}

# Library cache lock and pin modes, as the strict blocking report names them.
LOCK_MODE_NAMES = {0: "None", 1: "Null", 2: "Share", 3: "Exclusive"}

# Lower-case lock mode names used by the per-owner lock report; 0 has no name.
LOCK_MODE_WORDS = {1: "null", 2: "share", 3: "exclusive"}

# Library cache object type codes (``kglobtyp``) and their names.
OBJECT_TYPES = {
    0: "NEXT OBJECT",
    1: "INDEX",
    2: "TABLE",
    3: "CLUSTER",
    4: "VIEW",
    5: "SYNONYM",
    6: "SEQUENCE",
    7: "PROCEDURE",
    8: "FUNCTION",
    9: "PACKAGE",
    11: "PACKAGE BODY",
    12: "TRIGGER",
    13: "TYPE",
    14: "TYPE BODY",
    19: "TABLE PARTITION",
    20: "INDEX PARTITION",
    21: "LOB",
    22: "LIBRARY",
    23: "DIRECTORY",
    24: "QUEUE",
    28: "JAVA SOURCE",
    29: "JAVA CLASS",
    30: "JAVA RESOURCE",
    32: "INDEXTYPE",
    33: "OPERATOR",
    34: "TABLE SUBPARTITION",
    35: "INDEX SUBPARTITION",
    40: "LOB PARTITION",
    41: "LOB SUBPARTITION",
    42: "MATERIALIZED VIEW",
    43: "DIMENSION",
    44: "CONTEXT",
    46: "RULE SET",
    47: "RESOURCE PLAN",
    48: "CONSUMER GROUP",
    51: "SUBSCRIPTION",
    52: "LOCATION",
    55: "XML SCHEMA",
    56: "JAVA DATA",
    57: "SECURITY PROFILE",
    59: "RULE",
    62: "EVALUATION CONTEXT",
}

# Object ids that name undo rather than a catalog object in sampled waits.
UNDO_OBJECT_TYPES = {0: "Undo Header/Undo block", -1: "Undo Block"}
