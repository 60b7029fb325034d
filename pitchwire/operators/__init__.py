"""DataFrame-to-DataFrame jobs; each works the same on batch and streaming input
unless its docstring says otherwise."""
