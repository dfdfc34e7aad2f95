"""Readers and writers: landed tables, CSV, mail folders, web responses, images."""
