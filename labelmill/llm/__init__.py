"""Operators that prepare text corpora for language model training. The rest of the package does not depend on them.

Two conventions apply throughout. Operators read only the columns they name, so other input columns never
conflict with theirs. Operators that compare rows identify each row by its id: see
``documents.one_row_per_id`` for how missing and duplicate ids are handled.
"""
