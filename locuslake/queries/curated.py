"""Manually curated warehouse mappings and overrides, passed as arguments to the jobs in `plans`."""

# Name of the first data release, and the IDs of all registered releases.
FIRST_SOURCE_NAME = "Atlas pilot"
REGISTERED_SOURCE_IDS = [1, 2]

# File name -> tissue ID, for file names that omit the parentheses in the tissue name.
FILE_OVERRIDES = {"Brain_Ridge_deep_nuclei_Analysis_cis-eQTLs.txt": 38}

# Detailed tissue name -> tissue ID, for names that fail to match because they were cleaned or shortened in the
# dimension. Any other name falls back to the default ID.
RETRY_TISSUES = {
    "Stomach": 23,
    "Brain - Forward girdle surface (zone K7)": 41,
    "Brain - Lower signal cluster (deep nuclei)": 45,
    "Esophagus - Lower gateway ringmuscle": 22,
}
RETRY_DEFAULT_TISSUE = 29

# ID of the tissue to retire -> ID of the tissue it duplicates, or None if it is not a duplicate.
RETIRED_TISSUES = {54: 23, 55: 20, 58: 29, 56: None}
