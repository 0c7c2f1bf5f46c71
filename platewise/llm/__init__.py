"""Text corpus preparation for language-model training: filtering, deduplication, mixing and encoding.

Nothing else in the library imports this package. Its operators take DataFrames with the columns
``doc_id`` and ``text``. Additional columns do not affect them, regardless of their names.
"""

import sys

from platewise.session import register_module_by_value

register_module_by_value(sys.modules[__name__])
