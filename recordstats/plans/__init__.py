"""Jobs composed from the operators: ``text``, ``flights``, ``weather``,
``merges`` (batch folding into totals tables) and ``runs`` (file-to-file
entry points)."""
