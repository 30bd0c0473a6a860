"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Its operators follow these conventions:

* A document is identified by the composite key (``doc_id``, ``text``). Rows matching on both get the same result;
  rows sharing only the id are different documents. A null id is valid and sorts first.
* Null text is treated as an empty string.
* Operators read only their documented columns. Those that return documents pass other columns through.
* Intermediate results are materialised as tables under ``spark.checkpoint.dir``, so losing an executor only
  requires rerunning its own tasks.
"""
