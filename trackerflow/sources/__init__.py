"""Readers of the recorded inputs and writers of the files the uploader reads."""
