"""Load planning: resolve names, options, schemas and save modes before any data is written."""
