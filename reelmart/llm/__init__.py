"""Operators that prepare a text corpus for training a language model.

A document is a row with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

* null text is treated as empty, and text is never truncated for performance;
* a null ``doc_id`` sorts last;
* rows with the same id but different text are distinct documents;
* rows with the same id and text count as one document, and each row receives its result;
* an output column overwrites an input column of the same name, and no other names are reserved;
* empty input produces empty output.

Cross-document operators scan their input several times, and again when an executor is lost, so
pass them a materialized table.
"""
