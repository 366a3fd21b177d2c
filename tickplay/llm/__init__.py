"""Operators that turn a raw corpus into training data for language models.

All operators follow three conventions. Unused columns pass through, and an output column replaces
any input column with the same name. Empty input produces empty output. Reused intermediate results
are written to the session's shared checkpoint folder, so losing an executor only requires rerunning
its active tasks.
"""
