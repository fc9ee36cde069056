"""Business parameters: merchant lists, tags, markers and status codes.

Everything a report matches on lives here so a deployment can override it
without touching operator code.  ``DEFAULT_POLICY`` is the current rule set;
``LEGACY_POLICY`` reproduces the older stage attribution used by historical
reports.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from typing import Tuple


def _numbered(prefix: str, count: int) -> Tuple[str, ...]:
    return tuple(f"{prefix}{i:02d}" for i in range(1, count + 1))


def _lettered(prefix: str, count: int) -> Tuple[str, ...]:
    return tuple(f"{prefix}{chr(ord('A') + i)}" for i in range(count))


# Order status codes and their display labels.
STATUS_LABELS = {
    13: "订单取消",
    1: "待支付",
    10: "已退款",
    12: "待审核",
    2: "待发货",
    3: "待收货",
    4: "租赁中",
    8: "已完成",
    5: "待归还",
    6: "待商家收货",
    15: "检测中",
    7: "退押中",
    11: "待退押金",
    9999: "逾期订单",
}

# Deduplication rank of ranked statuses (higher wins); unranked valid statuses beat all of them.
STATUS_PRIORITY = {13: 1, 1: 2, 10: 3, 12: 4, 2: 5, 3: 6, 4: 7, 8: 8}

# Statuses whose order counts as fulfilled (goods left the warehouse).
FULFILLED_STATUSES = (2, 3, 4, 5, 6, 8, 15)

# Statuses that mean the order never got past payment pre-authorisation.
NOT_APPLIED_STATUSES = (1, 13)

# Statuses whose review outcome is "shipped" when no earlier rule fires.
SHIPPED_STATE_STATUSES = (2, 3, 4, 8)

# Funnel states that cancel a fulfilled status.
SHIP_BLOCKING_STATES = ("manual_reject", "cancelled", "unreachable", "pending")


@dataclass(frozen=True)
class Policy:
    """Lists and switches that drive cleaning, attribution and funnels."""

    staff_names: Tuple[str, ...] = ("内测员甲", "内测员乙", "内测员丙", "运营测试号", "质检专员")
    test_activity_type: int = 4
    fake_order_marker: str = "刷单"
    valid_statuses: Tuple[int, ...] = tuple(sorted(STATUS_LABELS))
    transfer_merchants: Tuple[str, ...] = field(default_factory=lambda: _numbered("转单合作商", 8))
    excluded_merchants: Tuple[str, ...] = field(default_factory=lambda: _lettered("三方联营商户", 20))
    # Tips that mark an order taken back by a second-chance strategy.
    recovery_tags: Tuple[str, ...] = (
        "策略241205", "策略241212", "命中自有模型回捞策略", "回捞策略250330命中", "联合拒量订单", "支付宝联合运营",
    )
    # The recovery tags without the joint-operation markers.
    base_recovery_tags: Tuple[str, ...] = ("策略241205", "策略241212", "命中自有模型回捞策略", "回捞策略250330命中")
    # Tips that mark an order run jointly with a partner.
    joint_tags: Tuple[str, ...] = ("联合拒量订单", "支付宝联合运营订单")
    joint_blank_reason_tag: str = "支付宝联合运营订单"
    # Risk results that block an order before it applies.
    pre_block_contains: Tuple[str, ...] = ("id_card不得为空", "mobile校验不通过", "name校验不通过", "年龄超过49岁或低于18岁")
    pre_block_equals: Tuple[str, ...] = ("风控未通过", "黑名单用户")
    auto_transfer_reason: str = "系统风控拒绝转移"
    lock_on_ship_tip: str = "发货需上锁"
    # Staff note markers that introduce a cancel, manual-reject and unreachable reason.
    cancel_marker: str = "客户申请取消："
    manual_marker: str = "审核不通过："
    unreachable_marker: str = "用户无法联系："
    # Product-name fragments that mark second-hand goods.
    second_hand_marks: Tuple[str, ...] = ("99新", "95新", "准新", "90新")
    # Channel labels the reports single out.
    zhima_channel: str = "芝麻租物"
    douyin_channel: str = "抖音渠道"
    jd_channel: str = "京东渠道"
    unknown_source: str = "未知渠道"
    # Older attribution: pre-ship reject is judged after unreachable, a blank
    # reason counts as a reason, pre-ship rejects exclude shipped orders, and
    # channel rules 4 (type 48/81 source+order type) and 6 (Weibo) are absent.
    legacy: bool = False

    def with_overrides(self, **changes) -> "Policy":
        return replace(self, **changes)


DEFAULT_POLICY = Policy()

LEGACY_POLICY = Policy(
    transfer_merchants=_numbered("转单合作商", 6),
    excluded_merchants=_lettered("三方联营商户", 16),
    recovery_tags=("策略241205", "策略241212", "命中自有模型回捞策略", "回捞策略250330命中", "支付宝联合运营"),
    joint_tags=(),
    legacy=True,
)
