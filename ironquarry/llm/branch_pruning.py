"""Prune the branches of a page based on their importance in the site style tree.

Markup acts as a prior on importance. It is strongest for single-page hosts, where entropy is
uninformative, and decays as the page count grows. It cannot prune the branch that the tree
identifies as the main content. It never decays to zero, as user comments vary as much as articles.
"""

import math
from typing import NamedTuple

# Prior for a node's importance, with a pseudo-count of one page. Observed pages update it.
DEFAULT_IMPORTANCE = 0.6

# Weights per role: (single-page host, limit as the page count grows).
ROLE_WEIGHTS = {"aside": (0.05, 0.25), "outside": (0.25, 0.25), "doubtful": (0.5, 1.0)}

# Number of additional pages at which a weight is halfway between its two values.
_DECAY_PAGES = 4

# Article sections whose class suggests boilerplate are down-weighted below this length.
_PARAGRAPH_LENGTH = 200

# To override its markup, a branch needs this much content and the highest weighted content score.
# An explicit aside, unlike a form or a suspicious name, needs several times as much.
_MIN_CONTENT = 36
_BOILERPLATE_PENALTY = 5


class Branch(NamedTuple):
    """A branch of one layout, with its node's metrics aggregated over all pages of the site."""

    parent: int
    mark: str | None
    pages: int
    importance: float
    length: float
    link_share: float

    def content(self) -> float:
        """Estimate the number of non-link text characters unique to each page."""
        return self.importance * self.length * (1 - self.link_share)

    def weight(self, role: str) -> float:
        initial, limit = ROLE_WEIGHTS.get(role, (1.0, 1.0))
        return initial + (limit - initial) * (self.pages - 1) / (
            self.pages - 1 + _DECAY_PAGES
        )


def _assign_roles(branches: list[Branch]) -> list[str]:
    """Assign each branch a role based on its own markup and that of its ancestors."""
    roles = []
    for branch in branches:
        parent_role = roles[branch.parent] if roles else "outside"
        if parent_role == "aside" or branch.mark in ("aside", "form"):
            roles.append("aside")
        elif branch.mark == "article":
            roles.append("article")
        elif parent_role == "outside":
            roles.append("aside" if branch.mark else "outside")
        else:
            roles.append(
                "doubtful" if branch.mark or parent_role == "doubtful" else "inside"
            )
    if "article" not in roles:
        return ["unmarked" if role == "outside" else role for role in roles]
    return roles


def _unmark_main_content(branches: list[Branch]) -> list[Branch]:
    """Clear boilerplate marks from the branch with the best content score and its ancestors."""
    roles = _assign_roles(branches)
    eligible = ["article" not in roles]
    penalties = [1]
    best_index = -1
    best_score = 0.0
    for index, (branch, role) in enumerate(zip(branches, roles)):
        if index:
            eligible.append(eligible[branch.parent] or role == "article")
            is_explicit_aside = branch.mark == "aside"
            penalties.append(
                _BOILERPLATE_PENALTY if is_explicit_aside else penalties[branch.parent]
            )
        content = branch.content() / penalties[index]
        score = (
            content * branch.weight(role) * (role != "aside" or content >= _MIN_CONTENT)
        )
        if eligible[index] and score > best_score:
            best_index, best_score = index, score
    updated = list(branches)
    while best_index >= 0:
        if updated[best_index].mark != "article":
            updated[best_index] = updated[best_index]._replace(mark=None)
        best_index = updated[best_index].parent
    return updated


def compute_keep_mask(branches: list[Branch], threshold: float) -> list[bool]:
    """Keep a branch if it or a descendant reaches `threshold` times the page's top importance."""
    branches = _unmark_main_content(branches)
    roles, scores = _assign_roles(branches), []
    max_importance = max(branch.importance for branch in branches)
    max_length = max(branch.length for branch in branches)
    for branch, role in zip(branches, roles):
        importance = branch.importance
        if importance and role not in ("article", "inside"):
            # Short branches must vary as much as the top branch: titles do, rotating ads do not.
            importance = max_importance * (importance / max_importance) ** (
                1 + math.log2(max_length / branch.length)
            )
            importance *= 1 - branch.link_share
        if role == "doubtful":
            importance *= min(branch.length / _PARAGRAPH_LENGTH, 1)
        scores.append(importance * branch.weight(role))

    # Compare boilerplate against the score of a unique article, even if this one is a duplicate.
    boilerplate_mask = [role in ("aside", "outside") for role in roles]
    max_score = max(
        (
            score
            for score, is_boilerplate in zip(scores, boilerplate_mask)
            if not is_boilerplate
        ),
        default=0,
    )
    for index in range(len(branches) - 1, 0, -1):
        parent = branches[index].parent
        scores[parent] = max(scores[parent], scores[index])
    return [
        0 < score >= threshold * (1 if is_boilerplate else max_score)
        for score, is_boilerplate in zip(scores, boilerplate_mask)
    ]
