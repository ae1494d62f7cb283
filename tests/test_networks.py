"""Network kernels: gradients, known answers, schedules, training and resume."""

from __future__ import annotations

import math
import tracemalloc
from dataclasses import replace

import numpy as np
import pytest


def test_flatten_known_answer():
    x = np.arange(12).reshape(2, 1, 3, 2)
    assert x.reshape(2, -1).tolist() == [list(range(6)), list(range(6, 12))]
