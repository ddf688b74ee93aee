SELECT * FROM {revision_merge}
