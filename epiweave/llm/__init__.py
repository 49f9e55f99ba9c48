"""Operations that turn collected documents into training data for language models.

Each module holds one operation as DataFrame-to-DataFrame functions; ``jobs`` applies them
to a folder of tables.
"""
