"""Operations of a training-data pipeline on corpora of text, pages, chats and vectors.

Each module holds one operator with its own general interface; ``queries`` applies
them to the tables of a corpus folder.
"""
