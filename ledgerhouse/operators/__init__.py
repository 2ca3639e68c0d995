"""DataFrame operators of the mart, the vault loaders and the data audits."""
