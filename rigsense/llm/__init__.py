"""Preparing text corpora for training language models.

Each module holds one operator on a table of texts and the job that applies it
to a lake's ``documents`` or ``pages`` table:

* :mod:`language` - language identification by cross-parsing;
* :mod:`exact_copies`, :mod:`simhash` - exact and near-duplicate removal;
* :mod:`mixing` - interleaving sources to target weights;
* :mod:`bpe` - byte-pair encoding and decoding;
* :mod:`personal_data`, :mod:`secrets` - spans of identifiers and credentials;
* :mod:`quality` - text statistics and a likelihood-ratio filter;
* :mod:`periodic_runs` - texts that repeat themselves;
* :mod:`conversations` - repair of chat transcripts;
* :mod:`token_files` - token ids in compact files;
* :mod:`site_lines`, :mod:`main_text` - boilerplate removal on web pages.
"""
