"""Readers for captured tables, payload decoders and replay sources."""
