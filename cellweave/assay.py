"""Assay constants shared across jobs."""

TRAIN = "train"
TEST = "test"
STACKED_SPLIT = "all"

# The cohort's technology label, and the donors whose gender flag is 0.
COHORT_TECHNOLOGY = "citeseq"
GENDER_ZERO_DONORS = (13176,)

# Dimensions of a reduced feature block, the model input, the protein panel and its latent encoding.
BLOCK_WIDTH = 128
N_FEATURES = 256
N_TARGETS = 140
N_LATENT = 16

# Donor folds, neighbours per cell, batch sizes of dense and sparse inputs, and the random seed.
N_FOLDS = 3
N_NEIGHBORS = 16
BATCH_SIZE = 128
SPARSE_BATCH_SIZE = 512
SEED = 42

# Stop after more than EARLY_STOPPING_PATIENCE epochs without improvement, but not before MIN_EPOCH.
EARLY_STOPPING_PATIENCE = 5
MIN_EPOCH = 11
