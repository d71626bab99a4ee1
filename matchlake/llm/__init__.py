"""Text corpus preparation for language-model training: filtering, deduplication, mixing, tokenization and archiving.

The rest of the library does not depend on this package.
"""

from matchlake.runtime import register_module_by_value

register_module_by_value(__name__)
