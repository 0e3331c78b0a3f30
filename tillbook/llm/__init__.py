"""Prepare a text corpus for training language models.

``toxicity``         a chain of linear classifiers, one per category
``jaccard``          near-duplicate clustering with a grouped prefix join
``decontamination``  exact and fuzzy matching of benchmark items in documents
``pii``              PII detection and redaction
``mixing``           source interleaving by target weight
``language``         hierarchical language identification (family, then language)
``secret_scan``      credential detection with a trigram index
``token_counts``     token counts under a unigram vocabulary
``vector_search``    exact top-k inner product search
``warc``, ``fixity`` web archives, and Merkle audits of their replicas
``queries``          entry points that run these over a folder of Parquet tables

A documents table has a ``doc_id`` (integer) and a ``text`` column. Operators read only the columns
they reference, so other columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
