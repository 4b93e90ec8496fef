"""Inputs and outputs: declared schemas, log readers, table writers and served documents."""
