"""Operations on text corpora for training language models: filtering, deduplication,
decontamination, mixing, archives and token files."""
