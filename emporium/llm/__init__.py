"""Operations that prepare large text corpora for training: extraction, filters, duplicates, encoding."""
