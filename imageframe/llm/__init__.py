"""Jobs that prepare text for training language models: URL rules, personal data, fixity audits, chat
repair, quality, near copies, packing, repeated passages, page text and benchmark leaks."""
