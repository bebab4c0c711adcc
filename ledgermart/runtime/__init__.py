"""Runtime utilities for operators and jobs: file system access, shared scratch space and input size estimates."""
