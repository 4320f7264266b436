"""Operations of a training-data pipeline over text corpora.

Classification, near-duplicate detection, benchmark decontamination, secret
scanning, language-model scoring, fingerprints, web archives and sequence
packing, each as DataFrame -> DataFrame functions.
"""
