"""Prepare text corpora for language-model training: extraction, deduplication, filtering and packing.

Nothing else in kerf depends on this subpackage.
"""

from kerf.distributed.execution import register_module_by_value

register_module_by_value(__name__)
